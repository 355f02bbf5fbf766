"""Encode texts with a ``tokenizers`` file, caching the token ids of each distinct word.

A byte-pair tokenizer never merges across the space before a word, or between a word and the punctuation
or newline after it. A text can therefore be split at those boundaries and each piece encoded separately.
Nearly all pieces in a corpus are repeats, so they are served from the cache.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daybook.llm.arrays import Ragged, prefix_sums, concat_ranges
from daybook.llm.text import span_hashes

# A worker resets its word cache once over half the slots are used or the cached token ids exceed the limit.
_SLOTS = 1 << 22
_MAX_CACHED_IDS = 16_000_000
_WORDS_PER_STEP = 1 << 15
# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXTS = [
    "It's  12 345 o'clock ,\n\n and\t ΟΔΟΣ  é ́ (of the) 漢 字 !\n ",
    " of the",
    "New York.\nU.S. (a-b)",
]


class TokenizerFile:
    """A tokenizer for use in Spark tasks. The file is read once on the driver and broadcast.

    A relative ``path`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, path: str, folder: str | None = None
    ) -> None:
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_text(encoding="utf-8")
        encoder = Encoder(definition)
        self.n_ids = encoder.n_ids
        self.dtype = encoder.dtype
        self._definition = spark.sparkContext.broadcast(definition)

    def require_id(self, token_id: int) -> None:
        """Raise ``ValueError`` if ``token_id`` is out of range for the vocabulary."""
        if not 0 <= token_id < self.n_ids:
            raise ValueError(f"id {token_id} is not in a vocabulary of {self.n_ids}")

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by ``end_id``. No other special tokens are added."""
        ids = _worker_encoder(self._definition.value).encode(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id), prefix_sums(ids.lengths + 1)
        )


class Encoder:
    """A caching encoder that matches ``tokenizers`` output. Encodes whole texts if merges may cross spaces."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._ends_word = _word_boundary_table(added_tokens)
        self._known = _WordCache(self.dtype)
        is_byte_level = '"ByteLevel"' in json.dumps(
            json.loads(definition)["pre_tokenizer"]
        )
        self._by_word = (
            is_byte_level
            and not any(" " in token for token in added_tokens)
            and self._passes_trial()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must not be null."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _passes_trial(self) -> bool:
        actual = self._encode_by_word(pa.array(_PROBE_TEXTS))
        expected = self._encode_whole(_PROBE_TEXTS)
        return np.array_equal(actual.values, expected.values)

    def _encode_whole(self, texts: list[str]) -> Ragged:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            prefix_sums(list(map(len, ids))),
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        raw = Ragged.from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        is_boundary[1:-1] = self._ends_word.take(
            raw.values[:-1].astype(np.uint16) << 8 | raw.values[1:]
        )
        spaces = np.flatnonzero(raw.values[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[raw.values[spaces + 1]]
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = [Ragged(np.zeros(0, self.dtype), np.zeros(1, np.int64))]
        for start in range(0, len(boundaries) - 1, _WORDS_PER_STEP):
            offsets = boundaries[start : start + _WORDS_PER_STEP + 1]
            chunks.append(
                self._encode_words(
                    Ragged(raw.values[offsets[0] : offsets[-1]], offsets - offsets[0])
                )
            )
        ids = Ragged.joined(chunks)
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, raw.offsets)])

    def _encode_words(self, words: Ragged) -> Ragged:
        if self._known.is_full:
            self._known = _WordCache(self.dtype)
        slots, misses = self._known.find(
            span_hashes(words.values, words.offsets[:-1], words.offsets[1:])
        )
        if len(misses):
            data = words.values.tobytes()
            starts = words.offsets[misses].tolist()
            ends = words.offsets[misses + 1].tolist()
            uncached_words = [
                data[start:end].decode()
                for start, end in zip(starts, ends, strict=True)
            ]
            encoding = self._tokenizer.encode(
                uncached_words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(uncached_words)
            )
            self._known.fill(
                slots[misses],
                Ragged(np.array(encoding.ids, self.dtype), prefix_sums(lengths)),
            )
        return self._known.ids(slots)


class _WordCache:
    """An open-addressing hash table mapping a word hash to the offset and length of its ids in a shared buffer."""

    def __init__(self, dtype: np.dtype) -> None:
        self._table = np.zeros(
            _SLOTS, [("key", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.zeros(0, dtype)
        self._n_words = self._n_ids = 0

    @property
    def is_full(self) -> bool:
        return self._n_words > _SLOTS // 2 or self._n_ids > _MAX_CACHED_IDS

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and one input index per newly inserted word. The caller must ``fill`` new slots."""
        keys = self._table["key"]
        lookup_keys = hashes | np.uint64(1)
        slots = (hashes >> np.uint64(32)).view(np.int64) & (_SLOTS - 1)
        pending = np.flatnonzero(keys[slots] != lookup_keys)
        inserted = [np.zeros(0, np.int64)]
        while len(pending):
            insertable = pending[keys[slots[pending]] == 0]
            inserted.append(
                insertable[np.unique(slots[insertable], return_index=True)[1]]
            )
            keys[slots[inserted[-1]]] = lookup_keys[inserted[-1]]
            pending = pending[keys[slots[pending]] != lookup_keys[pending]]
            slots[pending] = (slots[pending] + 1) & (_SLOTS - 1)
        return slots, np.concatenate(inserted)

    def fill(self, slots: np.ndarray, ids: Ragged) -> None:
        end = self._n_ids + len(ids.values)
        if end > len(self._pool):
            self._pool = np.pad(self._pool, (0, end))
        self._pool[self._n_ids : end] = ids.values
        self._table["start"][slots], self._table["length"][slots] = (
            self._n_ids + ids.offsets[:-1],
            ids.lengths,
        )
        self._n_words, self._n_ids = self._n_words + len(slots), end

    def ids(self, slots: np.ndarray) -> Ragged:
        entries = self._table.take(slots)
        lengths = entries["length"].astype(np.int64)
        return Ragged(
            self._pool.take(concat_ranges(entries["start"], lengths)),
            prefix_sums(lengths),
        )


def _word_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that always mark a word boundary and do not occur in an added token."""
    table = np.zeros((256, 256), bool)
    delimiters = string.punctuation.replace("'", "") + "\n"
    table[np.ix_(list(string.ascii_letters.encode()), list(delimiters.encode()))] = True
    for token in added_tokens:
        for left, right in (
            *pairwise(token.lower().encode()),
            *pairwise(token.upper().encode()),
        ):
            table[left, right] = False
    return table


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)
