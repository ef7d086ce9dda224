"""A size-bounded Bloom filter, built with Spark and probed with NumPy.

It is only a prefilter: an exact check follows each use, so a saturated filter slows a job without affecting results.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 8 << 20

_BITS_PER_KEY = 32
_NUM_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key's high bits select a 64-bit block, and its low bits select three bits in it."""

    blocks: np.ndarray
    shift: int

    @classmethod
    def of(cls, rows: DataFrame, key: Column, count: int) -> "BloomFilter":
        """Build a filter sized for ``count`` rows. Keys must be 64-bit hashes."""
        index_bits = max(
            1, (min(count * _BITS_PER_KEY // 64, MAX_BYTES // 8) - 1).bit_length()
        )
        bit_positions = (
            F.shiftright(key, 6 * probe).bitwiseAND(63).cast("int")
            for probe in range(_NUM_PROBES)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        populated_blocks = (
            rows.groupBy(F.shiftrightunsigned(key, 64 - index_bits).alias("block"))
            .agg(
                F.bit_or(
                    reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
                ).alias("bits")
            )
            .toArrow()
        )
        blocks = np.zeros(1 << index_bits, np.int64)
        blocks[populated_blocks["block"].to_numpy()] = populated_blocks[
            "bits"
        ].to_numpy()
        return cls(blocks.view(np.uint64), 64 - index_bits)

    @property
    def false_share(self) -> float:
        """The estimated false positive rate."""
        return float(np.mean((np.bitwise_count(self.blocks) / 64) ** _NUM_PROBES))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        keys = keys.view(np.uint64)
        block = self.blocks[(keys >> self.shift).view(np.int64)]
        matches = block >> (keys & 63)
        for probe in range(1, _NUM_PROBES):
            matches &= block >> (keys >> 6 * probe & 63)
        return (matches & 1).astype(bool)
