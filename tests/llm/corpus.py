"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

# Possible input columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "row",
    "j",
    "key",
    "shard",
    "block",
    "ids",
    "start",
    "kept",
    "text_hash",
    "row_hash",
)


def random_text(
    seed,
    n_words,
    syllables=(
        "ta",
        "ko",
        "mi",
        "ru",
        "sen",
        "lo",
        "pa",
        "vi",
        "do",
        "ne",
        "ga",
        "shu",
    ),
):
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 345 !?"),
    (5, "one"),
    (6, "Ünï ΟΔΟΣ 漢字 😀\x00 it's  a\u00a0b <|endoftext|> \r\n x"),
    (7, random_text(7, 40_000)),
    (8, "x" * 3_000),
    (9, random_text(9, 30)),
    (9, random_text(9, 30)),
    (9, random_text(10, 30)),
    (None, random_text(11, 30)),
    (None, None),
    (-(2**63), random_text(9, 30)),
    (2**63 - 1, "last"),
]


def documents(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame that also has the `CONFLICTING_COLUMNS`."""
    df = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def reference_token_ids(filename, texts, eos_id):
    """Encode each full text with the tokenizers library and append `eos_id`."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(data):
    """Decode little-endian uint32 bytes into a list of token ids."""
    return np.frombuffer(data, "<u4").tolist()


def shingles(text, n):
    """Return the set of n-word shingles in a text."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def components(texts_by_id, n):
    """Map each id to the smallest id in its near-duplicate component, using all-pairs Jaccard similarity."""
    shingle_sets, labels = {
        doc_id: shingles(text, n) for doc_id, text in texts_by_id.items()
    }, {doc_id: doc_id for doc_id in texts_by_id}
    for a, b in combinations(texts_by_id, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
