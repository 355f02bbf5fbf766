"""Test the array helpers and the tokenizer's word cache against plain Python and the tokenizers library."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from daybook.llm import text, tokenizer
from daybook.llm.arrays import Ragged, ShardLayout
from daybook.llm.minhash import MinHash
from tests.llm.corpus import random_text, shingles

TEXT_FRAGMENTS = [
    *"aA é\u0301Σ\n\t\r\x00\x1c\x85\u00a0\u2003\u3000漢😀1.'<",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = text.words(
        text.to_code_points(pa.array(texts)), text.all_but_spaces()
    ).hashes
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc))
        for doc in texts
    ]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.values.tolist(), sum(expected, []), strict=True))
    assert (
        len(pairs)
        == len({word for _, word in pairs})
        == len({word_hash for word_hash, _ in pairs})
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_sizes_match_python_reference(texts, n):
    assert MinHash(shingle_words=n).sets(pa.array(texts)).lengths.tolist() == [
        len(shingles(doc, n)) for doc in texts
    ]


def test_long_thue_morse_words_have_distinct_hashes():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    word_pair = pa.array([word, word.translate({97: 98, 98: 97})])
    assert (
        len(
            set(
                text.words(text.to_code_points(word_pair), text.letters()).hashes.values
            )
        )
        == 2
    )


def test_ragged_array_round_trips_through_sliced_binary_column():
    original = Ragged(np.arange(6, dtype="<u2"), np.array([0, 2, 2, 5, 6]))
    decoded = Ragged.from_binary(original.to_binary().cast(pa.binary())[1:], "<u2")
    assert [decoded[row].tolist() for row in range(3)] == [[], [2, 3, 4], [5]]
    assert decoded.reduce(decoded.values).tolist() == [0, 9, 5]


def test_skewed_group_is_distributed_across_shards():
    groups = np.concatenate([np.full(30_000, 7), np.arange(60_000) % 500])
    layout = ShardLayout.of(np.bincount(groups), 3_000)
    shards = layout.place(
        groups, np.random.default_rng(0).integers(-(2**63), 2**63, len(groups))
    )
    assert np.bincount(shards).max() < 3_300
    assert set(shards[groups == 7]) == set(layout.shards(np.array([7])).values)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_token_ids_match_tokenizers_library(file, monkeypatch):
    # Shrink the cache to force hash collisions and repeated flushes.
    monkeypatch.setattr(tokenizer, "_SLOTS", 64)
    monkeypatch.setattr(tokenizer, "_WORDS_PER_STEP", 16)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    encoder = tokenizer.Encoder(tokenizer_json)
    hf_tokenizer = Tokenizer.from_str(tokenizer_json)
    monkeypatch.delattr(tokenizer.Encoder, "_encode_whole")

    @given(TEXTS | st.just([random_text(1, 500)]))
    @settings(deadline=None, max_examples=400)
    def assert_token_ids_match(texts):
        actual = encoder.encode(pa.array(texts))
        assert [actual[row].tolist() for row in range(len(texts))] == [
            hf_tokenizer.encode(doc, add_special_tokens=False).ids for doc in texts
        ]

    assert_token_ids_match()


def test_encodes_whole_texts_when_tokens_can_span_spaces():
    hf_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a b": 1, "c": 70_000}, unk_token="?")
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(",")
    assert tokenizer.Encoder(hf_tokenizer.to_str()).encode(
        pa.array(["a b,c"])
    ).values.tolist() == [1, 70_000]
