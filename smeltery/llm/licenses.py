"""Detect license notices in documents by patience alignment against templates.

A word that is unique in a notice is rarely unique in a long document, so the search uses
seed-and-extend: a template is aligned with a window around each seed, and the window grows as long
as more words align. Seeds are chosen so that every match contains one. The scan takes a single
pass, without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, sort_array

from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.llm.patience import Pair, align
from smeltery.llm.rows import make_document_udf, encode_utf8

_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed"} | {
    spelling: version
    for version in "1234"
    for spelling in (f"{version}.0", f"v{version}", f"v{version}.0")
}
# Stop extending after this many words without improvement, or twice the template length if greater.
_MAX_GAP_WORDS = 48
_NOTICES_SCHEMA = (
    "array<struct<license: string, start: int, end: int, coverage: double>>"
)


class _Match(NamedTuple):
    """An alignment of a template with the document words at the positions in ``span``."""

    license: str
    span: range
    aligned: int
    coverage: float

    def precedence(self) -> tuple:
        skipped = len(self.span) - self.aligned
        return (
            skipped - self.aligned,
            -self.coverage,
            len(self.span),
            self.license,
            self.span.start,
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id`` and license ``notices``, in order of appearance.

    Each notice has a ``license``, [``start``, ``end``) character offsets, and a ``coverage``: the
    fraction of template words that aligned. Matching ignores case and punctuation.

    Overlapping notices are resolved by highest score (aligned minus skipped words), then highest
    coverage, shortest span and license name. The selected notice is extended to further words of
    the same license unless another notice lies in between. Null or empty text has no notices.
    Duplicate input rows each produce an output row.
    """
    tokenized = [
        (name, _split_words(keywords), _split_words(text))
        for name, keywords, text in templates
    ]
    for name, keywords, words in tokenized:
        if not words:
            raise ValueError(f"A template for {name} has no words")
        if not set(keywords) <= set(words):
            raise ValueError(
                f"The key words of a template for {name} must occur in its text"
            )
    scan_udf = make_document_udf(
        partial(_find_notices, tokenized, min_coverage), _NOTICES_SCHEMA
    )
    return documents.select("doc_id", scan_udf(encode_utf8()).alias("notices"))


def add_license_summary(notices_df: DataFrame) -> DataFrame:
    """Add each row's distinct ``licenses`` and the ``license`` with the highest ``coverage``."""
    best_match = expr(
        "array_max(transform(notices, notice -> (notice.coverage, notice.license)))"
    )
    licenses = sort_array(array_distinct("notices.license"))
    return notices_df.withColumns(
        {
            "licenses": licenses,
            "license": best_match["license"],
            "coverage": best_match["coverage"],
        }
    )


def _split_words(text: str) -> list[str]:
    words = " ".join(_WORD_PATTERN.findall(text)).lower().split()
    return list(map(_CANONICAL_SPELLINGS.get, words, words))


def _find_notices(
    templates: list[tuple], min_coverage: float, content: bytes
) -> list[tuple]:
    text = content.decode(errors="replace")
    words = _split_words(text)
    counts = Counter(words)
    vocabulary = set(counts)
    matches = [
        _Match(
            name,
            range(pairs[0][0], pairs[-1][0] + 1),
            len(pairs),
            len(pairs) / len(template),
        )
        for name, keywords, template in templates
        if vocabulary.issuperset(keywords)
        for pairs in _find_alignments(
            words, counts, template, keywords, min_coverage * len(template)
        )
    ]
    if not matches:
        return []
    offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        (name, offsets[span[0]][0], offsets[span[-1]][1], coverage)
        for name, span, _, coverage in _resolve_overlaps(matches)
    ]


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Return non-overlapping matches in text order. A sparse match never displaces a dense one."""
    match_by_position: dict[int, _Match] = {}
    for match in sorted(set(matches), key=_Match.precedence):
        overlapping = {
            match_by_position[pos] for pos in match.span if pos in match_by_position
        }
        if len(overlapping) <= 1 and all(
            _subsumes_match(match, other) for other in overlapping
        ):
            match_by_position.update(dict.fromkeys(match.span, match))
    return sorted(set(match_by_position.values()), key=lambda match: match.span.start)


def _subsumes_match(match: _Match, other: _Match) -> bool:
    contains_span = other.span[0] in match.span and other.span[-1] in match.span
    return (
        contains_span
        and match.license == other.license
        and match.coverage > other.coverage
    )


def _find_alignments(
    words: list[str],
    counts: Counter,
    template: list[str],
    keywords: list[str],
    min_words: float,
) -> Iterator[list[Pair]]:
    """Yield each alignment around a seed that has all keywords and at least ``min_words`` words."""
    if sum(map(counts.__contains__, template)) < min_words:
        return
    visited: set[Pair] = set()
    for seed in _find_seeds(words, counts, template, keywords, min_words):
        if seed in visited:
            continue
        for before, after in product(
            *(_extend_seed(words, template, seed, step) for step in (-1, 1))
        ):
            pairs = [*reversed(before), seed, *after]
            if len(pairs) >= min_words and {template[b] for _, b in pairs}.issuperset(
                keywords
            ):
                # Seeds with the same alignment offset would only find this notice again.
                visited.update((a, b) for a, b in pairs if a - b == seed[0] - seed[1])
                yield pairs


def _find_seeds(
    words: list[str],
    counts: Counter,
    template: list[str],
    keywords: list[str],
    min_words: float,
) -> Iterator[Pair]:
    """Return (document, template) position pairs of equal words, at least one in every match.

    A match contains all keywords, so seeding on one of them is enough. Without keywords, a match
    can omit at most k template words, so any k + 1 are enough; the rarest in the document are used.
    """
    if keywords:
        seed_positions = [
            pos for pos, word in enumerate(template) if word == keywords[0]
        ]
    else:
        by_rarity = sorted(range(len(template)), key=lambda pos: counts[template[pos]])
        seed_positions = by_rarity[: len(template) - ceil(min_words) + 1]
    seed_index: dict[str, list[int]] = {}
    for pos in seed_positions:
        seed_index.setdefault(template[pos], []).append(pos)
    return (
        (a, b)
        for a, word in enumerate(words)
        if word in seed_index
        for b in seed_index[word]
    )


def _extend_seed(
    words: list[str], template: list[str], seed: Pair, step: int
) -> Iterator[list[Pair]]:
    """Yield successively longer alignments going backward (``step`` -1) or forward (1) from a seed.

    The window grows one word at a time, since a larger increment could add both an anchor and its
    duplicate, making the anchor non-unique.
    """
    doc_pos, template_pos = seed
    remaining = template[template_pos::step][1:]
    vocabulary = set(remaining)
    max_gap = max(_MAX_GAP_WORDS, 2 * len(template))
    positions = range(doc_pos + step, len(words) if step > 0 else -1, step)
    window, best_count, best_width = [], 0, 0
    yield []
    for width, position in enumerate(positions, start=1):
        if best_count == len(remaining) or width - best_width > max_gap:
            return
        window.append(words[position])
        if (
            window[-1] in vocabulary
            and len(pairs := align(window, remaining)) > best_count
        ):
            best_count, best_width = len(pairs), width
            yield [(positions[a], template_pos + step * (b + 1)) for a, b in pairs]
