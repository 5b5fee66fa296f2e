"""A Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third holds the second's false positives among the members, and so on until none remain.
A key is a member if the first filter to reject it is at an even level, counting from one. Both
construction and lookup use DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.storage.scratch import materialize

# Target false positives per filter, as a fraction of the smaller of its included and excluded key counts.
# This costs a few more bits per key than the space-optimal cascade, which needs six times as many levels.
_LEAK = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``. Different seeds give independent false positives."""

    seed: int
    n_hashes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this into one array, which is far cheaper to build than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        probes = _bit_positions(key, self.seed, self.n_hashes, len(self.words))
        return F.forall(
            probes, lambda probe: words[probe["word"]].bitwiseAND(probe["bit"]) != 0
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact only for member keys and keys in the universe."""
        matches = [level.passes(key) for level in reversed(self.levels)]
        return reduce(lambda acc, is_match: is_match & ~acc, matches, F.lit(False))


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade for the ``key`` values in ``members``. Both inputs may have duplicates but no nulls.

    The universe is scanned twice and never shuffled: only keys that pass the first filter are joined
    against the members. The cascade uses about ``1.44 * (6 + log2(universe / members))`` bits per
    member key, so callers can limit its size by limiting the number of members.
    """
    included = materialize(members.select("key").distinct())
    excluded = universe.select("key")
    n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
    levels = []
    while n_included := included.count():
        levels.append(_build_filter(included, n_included, n_excluded, seed=len(levels)))
        false_positives = (
            excluded.filter(levels[-1].passes(F.col("key")))
            .distinct()
            .join(included, "key", "left_anti")
        )
        included, excluded, n_excluded = (
            materialize(false_positives),
            included,
            n_included,
        )
    return BloomCascade(levels)


def _build_filter(
    keys: DataFrame, n_keys: int, n_excluded: int, seed: int
) -> BloomFilter:
    n_hashes = math.ceil(math.log2(max(n_excluded / n_keys, 1) / _LEAK))
    words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    probes = keys.select(
        F.inline(_bit_positions(F.col("key"), seed, n_hashes, len(words)))
    )
    for word_index, bits in probes.groupBy("word").agg(F.bit_or("bit")).collect():
        words[word_index] = bits
    return BloomFilter(seed, n_hashes, words)


def _bit_positions(key: Column, seed: int, n_hashes: int, n_words: int) -> Column:
    """Return a key's bit positions as structs of a ``word`` index and a ``bit`` mask."""

    def build_probe(hash_value: Column) -> Column:
        word_index = (F.shiftrightunsigned(hash_value, 6) % n_words).cast("int")
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
        )
        return F.struct(word_index.alias("word"), bit_mask.alias("bit"))

    hashes = F.transform(
        F.lit(list(range(n_hashes))),
        lambda hash_index: F.xxhash64(F.lit(seed), hash_index, key),
    )
    return F.transform(hashes, build_probe)
