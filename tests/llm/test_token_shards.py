"""Tests for the Feistel permutation, the tokenizer and binary shard round trips."""

from random import Random

import numpy as np
import pytest
import tiktoken

from smeltery.llm.feistel import permute
from smeltery.llm.token_shards import read_layout, read_sequences, write_token_shards
from smeltery.llm.tokenizer import SPLIT_PATTERN, Tokenizer, load_ranks
from smeltery.session import create_child_session
from tests.llm.corpus import documents, generate_text
from tests.support import bag

ROWS = [
    *((n, generate_text(n, 3 * n)) for n in range(40)),
    *(
        (40, None),
        (None, "no id"),
        (41, "twice"),
        (41, "twice"),
        (42, "<|endoftext|> é 漢 🙂\n"),
    ),
    *((43, generate_text(43, 5000)), (44, "z" * 9000)),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 32, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(load_ranks())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    return (
        output_dir,
        write_token_shards(
            documents(spark, ROWS), str(output_dir), **SMALL_SHARD_OPTIONS
        ).collect(),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_a_bijection(size):
    slots = permute(np.arange(size), size, key=7)
    assert (
        sorted(slots)
        == list(permute(slots, size, key=7, inverse=True))
        == list(range(size))
    )


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    first, second = (permute(np.arange(10_000), 10**15, key) for key in (1, 2))
    assert (
        abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05
        and not (first == second).any()
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    rng = Random(1)
    pieces = [
        *"   \n\t\xa0\x1c\x85\u2003\u3000\0|'é漢",
        "\0 |",
        "'s",
        "the",
        "42",
        "?!",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 10))) for _ in range(20_000)]
    encoded = tokenizer.encode([text.encode() for text in texts])
    for text, packed in zip(texts, encoded, strict=True):
        ids = np.frombuffer(packed, tokenizer.dtype).tolist()
        assert ids == [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
    assert [len(packed) for packed in tokenizer.encode([b"", b""])] == [2, 2]


@pytest.mark.parametrize(
    "pieces",
    [
        ["apple\n", "the\t", "42\n\n"],
        ["日本語の文章。", "我们的时间，"],
        ["the", "ing", "é"],
        " \n",
    ],
)
def test_long_runs_without_word_breaks_match_reference_encoding(tokenizer, pieces):
    reference = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(), special_tokens={}
    )
    texts = [
        "".join(Random(n).choices(pieces, k=n)) + "x"
        for n in (4096, 4097, 8193, 50_000)
    ]
    encoded = tokenizer.encode([text.encode() for text in texts])
    for text, packed in zip(texts, encoded, strict=True):
        ids = np.frombuffer(packed, tokenizer.dtype)
        assert np.array_equal(
            ids, [*reference.encode_ordinary(text), tokenizer.end_of_text]
        )


def test_encodes_millions_of_consecutive_spaces(tokenizer):
    text = b" " * 2_000_000 + b"x"
    *ids, _ = np.frombuffer(tokenizer.encode([text])[0], tokenizer.dtype).tolist()
    assert tokenizer.encoding.decode_bytes(ids) == text


def test_texts_round_trip_through_shards(written, tokenizer):
    output_dir, index = written
    layout = read_layout(str(output_dir))
    by_slot = np.array(list(read_sequences(str(output_dir))))
    stream = by_slot[layout.slots(np.arange(layout.sequences))].ravel().tolist()
    assert set(stream[layout.tokens - 1 :]) == {layout.end_of_text}
    assert sum(row.n_tokens for row in index) == layout.tokens

    texts = []
    for row in index:
        *ids, last_token = stream[row.token_start : row.token_start + row.n_tokens]
        assert last_token == layout.end_of_text and row.shard == row.slot // 100
        assert by_slot[row.slot, row.token_start % 32] == stream[row.token_start]
        texts.append((row.doc_id, tokenizer.encoding.decode(ids)))
    assert bag(texts) == bag((doc_id, text or "") for doc_id, text in ROWS)


def test_reading_resumes_at_any_slot(written):
    all_sequences = [sequence.tolist() for sequence in read_sequences(str(written[0]))]
    for slot in (1, 100, 257, len(all_sequences)):
        resumed = read_sequences(str(written[0]), slot)
        assert [sequence.tolist() for sequence in resumed] == all_sequences[slot:]


def test_output_is_independent_of_partition_and_pass_counts(spark, written, tmp_path):
    session = create_child_session(spark, {"spark.sql.shuffle.partitions": "3"})
    write_token_shards(
        documents(session, ROWS[::-1]), str(tmp_path), passes=1, **SMALL_SHARD_OPTIONS
    )
    first, second = (
        {p.name: p.read_bytes() for p in output_dir.glob("*.bin")}
        for output_dir in (written[0], tmp_path)
    )
    assert first == second and len(first) > 2


def test_rejects_directory_with_existing_output(spark, written):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), str(written[0]))


def test_empty_input(spark, tmp_path):
    assert write_token_shards(documents(spark, []), str(tmp_path)).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
