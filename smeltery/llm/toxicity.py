"""Score documents for toxicity with a string-kernel support vector machine.

Sentences and documents take the maximum score of their words, so one insult isn't diluted by a long
text. The model is trained on labelled sentences as bags of words (MI-SVM; Andrews et al., 2002):
every word in a clean sentence must score low, and at least one word in a toxic sentence high.

Training uses a size-limited sample. Scoring is a single pass over all texts with no shuffle.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from smeltery.llm.rows import release_memory, encode_utf8
from smeltery.llm.string_kernel import SvmModel, fit, compute_margins

_SENTENCE_END_PATTERN = re.compile(rb"(?<=\S\S[.!?])\s|\n")
_PUNCTUATION = string.punctuation.encode()
_SPACED_LETTERS_PATTERN = re.compile(rb" \S \S(?: \S)+(?!\S)")
# Longer words are split into overlapping chunks of this many bytes.
_MAX_WORD_LENGTH = 24
_WORD_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. ``max_documents`` and ``max_bytes`` limit the sample size per label."""

    max_documents: int = 4000
    max_bytes: int = 2**23
    landmarks: int = 512
    iterations: int = 4
    cost: float = 10.0
    seed: int = 0


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SvmModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    A row may be a single sentence or a whole document. Null labels are ignored, and conflicting
    labels resolve to 1. If either class has no words in the sample, the model flags nothing.
    """
    sample = _sample_training_data(documents, labels, config)
    toxic_texts, clean_texts = (
        [bytes(row.text) for row in sample if row.toxic == label] for label in (1, 0)
    )
    return fit_texts(toxic_texts, clean_texts, config)


def score(documents: DataFrame, model: SvmModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and highest-scoring word (``worst_word``).

    The decision boundary is 0.5. A text with no words scores 0 and has a null ``worst_word``.
    Identical texts get the same score, and duplicate rows are preserved.
    """
    return documents.select("doc_id", _score_text(model).alias("v")).select(
        "doc_id", "v.*"
    )


def drop_toxic(
    documents: DataFrame, model: SvmModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    scored = documents.select(
        struct("*").alias("row"), _score_text(model).alias("rating")
    )
    return scored.filter(col("rating.score") < threshold).select("row.*")


def words(text: bytes) -> list[bytes]:
    """Split text into lowercase words, removing punctuation and joining letters like "b a d"."""
    normalized = b" " + text.decode(errors="replace").lower().encode().translate(
        None, _PUNCTUATION
    )
    tokens = _SPACED_LETTERS_PATTERN.sub(
        lambda match: b" " + match[0].replace(b" ", b""), normalized
    ).split()
    if max(map(len, tokens), default=0) <= _MAX_WORD_LENGTH:
        return tokens
    stride = _MAX_WORD_LENGTH // 2
    return [
        w[i : i + 2 * stride]
        for w in tokens
        for i in range(0, max(len(w) - stride, 1), stride)
    ]


def fit_texts(
    toxic_texts: Sequence[bytes], clean_texts: Sequence[bytes], config: TrainingConfig
) -> SvmModel:
    """Train on in-memory texts, alternating between fitting the model and selecting examples.

    Positives are the highest-scoring word of each toxic sentence. Negatives are the highest-scoring
    clean words found so far (hard negative mining). Landmarks are selected from both classes.
    """
    clean_counts = Counter(chain.from_iterable(map(words, clean_texts)))
    clean_words = sorted(clean_counts, key=clean_counts.get, reverse=True)
    sentences, toxic_words = _select_toxic_sentences(toxic_texts, clean_counts)
    if not clean_words or not sentences:
        return SvmModel(np.zeros(0, np.int32), np.zeros(0, np.float32))

    rng = np.random.default_rng(config.seed)
    candidates = sorted(set(chain.from_iterable(sentences)))
    clean_idx = np.arange(len(clean_words))
    negative_idx = np.append(
        rng.permutation(clean_idx)[: config.landmarks], clean_idx[: config.landmarks]
    )
    for _ in range(config.iterations):
        positives, counts = zip(*Counter(toxic_words).most_common())
        negatives = [clean_words[i] for i in negative_idx]
        landmarks = [*positives[: config.landmarks // 2], *negatives][
            : config.landmarks
        ]
        labels = np.repeat([1, -1], [len(positives), len(negatives)])
        costs = config.cost * np.sqrt([*counts, *map(clean_counts.get, negatives)])
        model = fit([*positives, *negatives], labels, costs, landmarks)

        candidate_margins = dict(zip(candidates, compute_margins(model, candidates)))
        toxic_words = [
            max(sentence, key=candidate_margins.get) for sentence in sentences
        ]
        clean_margins = compute_margins(model, clean_words)
        negative_idx = np.union1d(
            negative_idx, np.argsort(-clean_margins)[: config.landmarks]
        )
        negative_idx = negative_idx[np.argsort(-clean_margins[negative_idx])]
    return model


def _select_toxic_sentences(
    toxic_texts: Sequence[bytes], clean_counts: Counter
) -> tuple[list, list]:
    """Propagate each toxic text's label to up to three sentences.

    Returns each sentence's candidate words and its initial positive example: a word containing a
    byte 5-gram that is frequent in toxic texts and rare in clean ones. A word is counted once per
    distinct following word, so near-duplicates don't inflate the counts.
    """
    successors = defaultdict(set)
    for word, next_word in chain.from_iterable(
        pairwise([*words(text), b""]) for text in toxic_texts
    ):
        successors[word].add(next_word)
    toxic_ngrams = Counter()
    clean_ngrams = Counter()
    word_scores = Counter()
    for word, next_words in successors.items():
        for ngram in _byte_ngrams(word):
            toxic_ngrams[ngram] += len(next_words)
    for word, count in clean_counts.items():
        for ngram in _byte_ngrams(word):
            clean_ngrams[ngram] += count
    for word in successors:
        word_scores[word] = max(
            toxic_ngrams[ngram] / (clean_ngrams[ngram] + 1)
            for ngram in _byte_ngrams(word)
        )

    sentences, toxic_words = [], []
    for text in toxic_texts:
        text_sentences = map(words, _SENTENCE_END_PATTERN.split(text))
        sentence_by_word = {
            word: sentence for sentence in text_sentences for word in sentence
        }
        top_words = nlargest(3, sentence_by_word, key=word_scores.__getitem__)
        for word in top_words:
            if (
                2 * word_scores[word] > word_scores[top_words[0]]
                and word_scores[word] >= 1
            ):
                sentences.append(
                    [w for w in sentence_by_word[word] if word_scores[w] >= 1]
                )
                toxic_words.append(word)
    return sentences, toxic_words


def _byte_ngrams(word: bytes) -> list[bytes]:
    padded = b" " + word + b" "
    return [padded[start : start + 5] for start in range(max(len(padded) - 4, 1))]


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list:
    """Collect distinct, untruncated labelled texts in random order, up to the per-label limits."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    hashed_labels = doc_labels.withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    matched_labels = hashed_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    toxic_labels, clean_labels = (
        matched_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_documents)
        for label in (1, 0)
    )
    texts = documents.select("doc_id", encode_utf8().alias("text"))
    sampled_texts = texts.join(
        broadcast(toxic_labels.unionByName(clean_labels)), "doc_id"
    )
    eligible_texts = sampled_texts.filter(length("text") <= config.max_bytes)
    distinct_texts = eligible_texts.groupBy("toxic", "text").agg(
        F.min("draw").alias("draw")
    )
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy("draw", "text")
    )
    sample = distinct_texts.withColumn("size", cumulative_bytes).filter(
        col("size") <= config.max_bytes
    )
    return sorted(sample.collect(), key=lambda row: row.size)


def _score_text(model: SvmModel) -> Column:
    """Return a (``score``, ``worst_word``) struct for ``text``, caching word margins per task."""

    @arrow_udf("struct<score: double, worst_word: string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache: dict[bytes, float] = {}
        for texts in batches:
            max_margins, worst_words = [], []
            for chunk in batched(texts, 1024):
                tokenized = [words(text.as_py()) for text in chunk]
                if len(margin_cache) > _WORD_CACHE_SIZE:
                    margin_cache.clear()
                uncached = list(
                    set(chain.from_iterable(tokenized)).difference(margin_cache)
                )
                margin_cache.update(
                    zip(uncached, compute_margins(model, uncached).tolist())
                )
                for word in (
                    max(tokens, key=margin_cache.get, default=None)
                    for tokens in tokenized
                ):
                    max_margins.append(margin_cache.get(word, -np.inf))
                    worst_words.append(word and word.decode(errors="ignore"))
            columns = [
                pa.array((1 + np.tanh(max_margins)) / 2),
                pa.array(worst_words, pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["score", "worst_word"])
        margin_cache.clear()
        release_memory()

    return score_batches.asNondeterministic()(encode_utf8())
