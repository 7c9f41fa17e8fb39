"""Bloom filters and filter cascades, built and queried using only DataFrame functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.llm.frames import bind
from emberloom.session import checkpoint_with_metrics

MAX_FILTER_BYTES = 16 * 2**20
MAX_LEVELS = 16
_LEVEL_ERROR_RATE = 1 / 64
# Number of bits in each bitmap returned by bitmap_construct_agg.
_PAGE_BITS = 32768


def _position(key: Column, salt: int, hash_index: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), hash_index, key), F.lit(8 * size))


def _hash_indices(n_hashes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n_hashes))


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but never false negatives."""

    bits: bytes
    hashes: int
    salt: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, count: int, error_rate: float, salt: int = 0
    ) -> "BloomFilter":
        """Build a filter from the ``count`` values in the ``key`` column.

        The size is capped at ``MAX_FILTER_BYTES``, beyond which the false positive rate rises.
        """
        optimal_bits = -count * math.log(error_rate) / math.log(2) ** 2
        size = min(MAX_FILTER_BYTES, max(1, math.ceil(optimal_bits / 8)))
        n_hashes = max(1, round(8 * size / max(count, 1) * math.log(2)))
        positions = F.transform(
            _hash_indices(n_hashes),
            lambda hash_index: _position(F.col("key"), salt, hash_index, size),
        )
        pages_df = (
            keys_df.select(F.explode(positions).alias("position"))
            .groupBy(F.expr(f"position DIV {_PAGE_BITS}"))
            .agg(F.bitmap_construct_agg(F.col("position") % _PAGE_BITS))
        )
        bits = bytearray(size + _PAGE_BITS // 8)
        for page_index, page in pages_df.collect():
            bits[page_index * len(page) : (page_index + 1) * len(page)] = page
        return cls(bytes(bits[:size]), n_hashes, salt)

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter; false means it is definitely absent."""

        def is_bit_set(position: Column) -> Column:
            offset = F.shiftright(position, 3).cast("int")
            byte = F.conv(
                F.hex(F.substr(F.lit(self.bits), offset + 1, F.lit(1))), 16, 10
            )
            return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1

        return F.forall(
            _hash_indices(self.hashes),
            lambda hash_index: bind(
                _position(key, self.salt, hash_index, len(self.bits)), is_bit_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership filter for a known universe of keys (Larisch et al., *CRLite*, 2017).

    The first level encodes the members, the second the non-members that pass the first, the third
    the members that pass the second, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from ``(key, member)`` rows.

        A duplicate key is a member if any of its rows is. The size is linear in the number of
        members and logarithmic in the size of the universe. Raises if more than ``MAX_LEVELS``
        filters are needed.
        """
        is_member = F.col("member")
        keys_df, counts = checkpoint_with_metrics(
            universe_df.groupBy("key").agg(F.bool_or(is_member).alias("member")),
            members=F.count_if(is_member),
            others=F.count_if(~is_member),
        )
        included_df = keys_df.filter(is_member)
        excluded_df = keys_df.filter(~is_member)
        count = counts["members"]
        # At this false positive rate, the second level has about as many keys as the first.
        error_rate = min(_LEVEL_ERROR_RATE, count / max(counts["others"], 1))
        levels = []
        while count:
            if len(levels) == MAX_LEVELS:
                raise ValueError(
                    f"{counts['members']:,} keys are too many for one cascade."
                )
            levels.append(
                BloomFilter.build(included_df, count, error_rate, salt=len(levels))
            )
            matched_df = excluded_df.filter(levels[-1].might_contain(F.col("key")))
            false_positives_df, metrics = checkpoint_with_metrics(
                matched_df, count=F.count("*")
            )
            included_df, excluded_df, count = (
                false_positives_df,
                included_df,
                metrics["count"],
            )
            error_rate = _LEVEL_ERROR_RATE
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
