"""Encode text as token ids with a ``tokenizers`` file, using a per-word cache.

Throughout this package a list of ids is a binary value of little-endian unsigned 32-bit integers,
which ``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.workers import chunked, row_bytes

ID = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

MAX_KNOWN_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32
TEXT_BYTES_PER_BATCH = 2 << 20

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_ASCII_NON_LETTER = ~_IS_ASCII_LETTER & (_BYTES < 0x80)
# Leading bytes that rule out whitespace. Non-ASCII whitespace in UTF-8 starts with C2 or E1-E3.
_IS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points from 256 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def broadcast_tokenizer(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> Broadcast:
    """Broadcast a tokenizer file: by default :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def encode_documents(
    documents: Iterable[tuple[int, str]], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[int, bytes]]:
    """Encode each ``(doc_id, text)`` as ``(doc_id, ids)`` within a task, appending ``end_id``."""
    encoder = _get_encoder(tokenizer.value)
    end_token = np.array([end_id], ID).tobytes()
    for chunk in chunked(documents, row_bytes, TEXT_BYTES_PER_BATCH):
        doc_ids, texts = zip(*chunk)
        yield from zip(doc_ids, (ids + end_token for ids in encoder.encode(texts)))


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    A byte-level tokenizer splits a text into words and encodes each independently. Pre-splitting at
    guaranteed word boundaries therefore gives the same ids, and each distinct word needs encoding
    only once. Pre-splitting is skipped for other tokenizers and texts containing a special token.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._takes_plain_words = self._splits_words and not any(
            map(_LATIN_WORD.fullmatch, self._special)
        )
        self._model = tokenizer.model
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text."""
        utf8_texts = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        if not len(data):
            return utf8_texts
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = _find_word_boundaries(data)
        for text, (start, end) in zip(texts, pairwise(text_offsets.tolist())):
            skip_split = not self._splits_words or any(
                token in text for token in self._special
            )
            # Clear any boundary before the last byte: it was based on the next text's first byte.
            is_boundary[start if skip_split else max(start, end - 1) : end] = False
        is_boundary[text_offsets] = True

        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encoded_words = pa.array(self._look_up(words.dictionary), pa.large_binary())
        _, id_offsets, ids = encoded_words.take(words.indices).buffers()
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            ids[start:end].to_pybytes()
            for start, end in pairwise(output_offsets.tolist())
        ]

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded_words = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(encoded_words) if ids is None]:
            word = words[index]
            encoded_words[index] = self._encode_word(word)
            if (
                len(self._known) < MAX_KNOWN_WORDS
                and len(word) <= MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = encoded_words[index]
        return encoded_words

    def _encode_word(self, word: str) -> bytes:
        if self._takes_plain_words and _LATIN_WORD.fullmatch(word):
            # Fast path: no splitting is needed, and calling the model directly takes half the time.
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets at which a byte-level tokenizer must split.

    The mask has one entry per byte, plus one for the end of the data.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current, following = data[:-1], data[1:]
    precedes_non_whitespace = _IS_NON_WHITESPACE.take(following)
    is_last_newline = (current == ord("\n")) & precedes_non_whitespace
    is_boundary[1:-1] = is_last_newline | (
        _IS_ASCII_LETTER.take(current) & _IS_ASCII_NON_LETTER.take(following)
    )
    is_boundary[:-2] |= is_last_newline | (
        (current == ord(" ")) & precedes_non_whitespace
    )
    return is_boundary
