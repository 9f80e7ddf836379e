"""Word-level sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text index, template index) pairs of matching words, increasing in both indices.

    Words that are unique in both sequences serve as anchors, and the longest order-preserving
    subsequence of anchors is matched. The gaps between anchors are aligned the same way, since a
    word may be unique within a gap. Gaps with no anchors fall back to a common prefix or suffix.
    """
    alignment: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_index, template_index = _unique(text, text_span), _unique(
            template, template_span
        )
        anchors = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        if matches := longest_increasing(anchors) or _match_prefix_or_suffix(
            text, template, text_span, template_span
        ):
            alignment += matches
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *matches,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(alignment)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest increasing subsequence by second element, using patience sorting."""
    # Each entry is a pile's top pair and a back-pointer to the previous pile's top at insertion.
    pile_tops: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[0][1])
        pile_tops[pile : pile + 1] = [(pair, pile_tops[pile - 1] if pile else None)]
    subsequence = []
    node = pile_tops[-1] if pile_tops else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique(words: Sequence[str], span: range) -> dict[str, int]:
    """Map each word that occurs exactly once in ``span`` to its position, ordered by position."""
    seen: dict[str, int] = {}
    for position in span:
        seen[words[position]] = -1 if words[position] in seen else position
    return {word: position for word, position in seen.items() if position >= 0}


def _match_prefix_or_suffix(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> list:
    """Return the index pairs of the spans' common prefix, or of their common suffix if longer."""
    candidates: list[list[Pair]] = [[], []]
    for matches, pairs in zip(
        candidates,
        (
            zip(text_span, template_span),
            zip(reversed(text_span), reversed(template_span)),
        ),
    ):
        for a, b in pairs:
            if text[a] != template[b]:
                break
            matches.append((a, b))
    return sorted(max(candidates, key=len))
