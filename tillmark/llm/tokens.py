"""Tokenize text into token ids using a ``tokenizers`` file."""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillmark.llm.arrays import lengths_to_offsets, concat_ranges
from tillmark.llm.words import Words, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_SLOT_BITS = 22
_ID_POOL_SIZE = 1 << 23
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_document_encoder(
    spark: SparkSession, path: str, eos_token_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that tokenizes texts and appends ``eos_token_id`` to each.

    The function returns a flat array of token ids and each text's offsets into it.
    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(
            len(offsets)
        )

    return encode


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``. Null texts produce no tokens.

    Some tokenizers discard whitespace and never merge a letter with the punctuation that follows it. For these, words
    can be tokenized independently, so each word is encoded once and stored in a fixed-size cache keyed by its 64-bit
    hash. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = "".join(
            sorted(set(string.punctuation) - set("".join(added_tokens)))
        )
        self._hashes = np.zeros(1 << _CACHE_SLOT_BITS, np.uint64)
        self._spans = np.zeros((1 << _CACHE_SLOT_BITS, 2), np.int32)
        self._pool = np.zeros(0, TOKEN_ID_DTYPE)
        probe = pa.array(
            [
                " ".join(
                    [
                        *(
                            f"It{mark}s a{mark}{mark}\t42 é\r\n"
                            for mark in string.punctuation
                        ),
                        *added_tokens,
                    ]
                )
            ]
        )
        self.by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (
            text.decode(errors="replace")
            for text in texts.fill_null("").cast(pa.binary()).to_pylist()
        )
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(text_ids) for text_ids in ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > _ID_POOL_SIZE:
            self._hashes[:], self._pool = 0, self._pool[:0]
        words, word_counts = split_words(texts, self._marks)
        hashes = words.hashes()
        slots = _slots(hashes)
        spans = self._spans.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._hashes[slots] != hashes)
        spans[cache_misses] = self._learn(words.take(cache_misses))
        return (
            self._pool[concat_ranges(spans[:, 0], spans[:, 1])],
            lengths_to_offsets(spans[:, 1])[lengths_to_offsets(word_counts)],
        )

    def _learn(self, words: Words) -> np.ndarray:
        """Encode and cache words, returning the start and length of each word's token ids in the pool."""
        unique_words, hashes, inverse_indices = words.distinct()
        ids, lengths = [], []
        for batch in batched(unique_words.strings(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        spans = np.column_stack(
            [len(self._pool) + lengths_to_offsets(lengths)[:-1], lengths]
        )
        self._pool = np.concatenate([self._pool, np.array(ids, TOKEN_ID_DTYPE)])
        slots, first_indices = np.unique(_slots(hashes), return_index=True)
        self._hashes[slots], self._spans[slots] = (
            hashes[first_indices],
            spans[first_indices],
        )
        return spans[inverse_indices]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _CACHE_SLOT_BITS)).view(np.int64)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its cache is reused across tasks."""
    return Encoder(definition)
