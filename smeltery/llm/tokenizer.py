"""Byte-level BPE tokenizer that packs token ids as little-endian integers."""

import os
from base64 import b64decode
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that matches whitespace in chunks so long runs don't overflow the regex stack.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")

# UTF-8 leading bytes that never start a whitespace character. The pattern always splits before a
# space followed by one of these, so the words between such spaces can be encoded independently.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x80), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Cannot occur inside a word, because the word would have been split at the space.
_WORD_SEPARATOR = "\0 |"


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR")
    content = Path(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    ).read_bytes()
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


class Tokenizer:
    """Batch tokenizer that encodes each distinct word only once per batch."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        special_tokens = {_WORD_SEPARATOR: self.end_of_text}
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_CHUNKED_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text, terminated by ``end_of_text``."""
        content = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        word_bounds = _find_word_boundaries(
            np.frombuffer(content, np.uint8), text_bounds
        )
        words = _split_at_boundaries(content, word_bounds).dictionary_encode()

        joined = _WORD_SEPARATOR.encode().join([*words.dictionary.to_numpy(False), b""])
        ids = self.encoding.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        word_ends = np.flatnonzero(ids == self.end_of_text)
        id_bounds = (
            np.append(0, word_ends - np.arange(len(word_ends))) * self.dtype.itemsize
        )
        packed = _split_at_boundaries(
            np.delete(ids, word_ends).astype(self.dtype), id_bounds
        ).take(words.indices)

        _, offsets, data = packed.buffers()
        starts = np.frombuffer(offsets, np.int32)[word_bounds.searchsorted(text_bounds)]
        eot_bytes = np.array(self.end_of_text, self.dtype).tobytes()
        return [
            data[start:end].to_pybytes() + eot_bytes
            for start, end in pairwise(starts.tolist())
        ]


def _find_word_boundaries(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[spaces] = _IS_WORD_START_BYTE[content[1:][spaces]]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _split_at_boundaries(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
