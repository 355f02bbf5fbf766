"""Exact set membership as a Column expression, by a cascade of Bloom filters (Larisch et al., 2017).

Level 0 holds the listed keys. Level 1 holds the other keys of the universe that pass level 0 by mistake,
level 2 the listed keys that pass level 1, and so on until a level makes no mistake. A key is listed if
the first level that lacks it has an odd number. The answer is exact for every key of the universe, at
a few bytes per listed key, and all of it is built and asked with built-in functions.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from daybook.runtime.workspace import new_folder, stored

# The levels after the first let one key in eight through.
_LATER_LEVEL_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A bit array in 64-bit ``words``, in which each key sets ``n_probes`` bits chosen by ``seed``."""

    words: tuple[int, ...]
    n_probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, n_probes: int, seed: int
    ) -> "BloomFilter":
        """A filter of the column ``key`` that is about half full, so each probe halves its false positives."""
        n_words = math.ceil(max(n_keys, 1) * n_probes / math.log(2) / 64)
        bits = keys.select(
            explode(array(*_bit_positions(col("key"), n_words, n_probes, seed))).alias(
                "bit"
            )
        )
        filled = bits.groupBy(shiftright("bit", 6)).agg(
            bit_or(expr("shiftleft(1L, int(bit & 63))"))
        )
        words = dict(filled.collect())
        return cls(
            tuple(words.get(number, 0) for number in range(n_words)), n_probes, seed
        )

    def might_contain(self, key: Column) -> Column:
        """True for every key that was put in, and for a few others."""
        # Folded into one constant array when the plan is optimised.
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        bits = array(*_bit_positions(key, len(self.words), self.n_probes, self.seed))
        return forall(
            bits,
            lambda bit: getbit(
                words[shiftright(bit, 6)], bit.bitwiseAND(63).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Levels that alternately hold listed keys and the false positives among the others."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Tell the non-null keys of ``listed`` from all others in ``universe``. Both have a column ``key``.

        The universe may hold repeats. It is read once, and only its false positives are shuffled. The first
        level is sized by the estimate ``universe_size`` so that those are fewer than the listed keys.
        """
        n_listed = listed.count()
        if not n_listed:
            return cls(())
        n_probes = max(math.ceil(math.log2(max(universe_size, 1) / n_listed)), 1)
        levels = [BloomFilter.build(listed, n_listed, n_probes, seed=0)]

        passing = universe.where(levels[0].might_contain(col("key"))).select(
            "key", lit(False).alias("is_listed")
        )
        by_key = passing.union(listed.select("key", lit(True))).groupBy("key")
        doubtful = stored(
            by_key.agg(F.max("is_listed").alias("is_listed")),
            new_folder(listed.sparkSession, "cascade"),
        )
        mistaken = doubtful.where(~col("is_listed"))
        rightful = doubtful.where("is_listed")
        while n_mistaken := mistaken.count():
            levels.append(
                BloomFilter.build(
                    mistaken, n_mistaken, _LATER_LEVEL_PROBES, seed=len(levels)
                )
            )
            mistaken, rightful = (
                rightful.where(levels[-1].might_contain(col("key"))),
                mistaken,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        return reduce(
            lambda deeper, level: level.might_contain(key) & ~deeper,
            reversed(self.levels),
            lit(False),
        )


def _bit_positions(key: Column, n_words: int, n_probes: int, seed: int) -> list[Column]:
    return [
        pmod(xxhash64(lit(seed), lit(probe), key), lit(64 * n_words))
        for probe in range(n_probes)
    ]
