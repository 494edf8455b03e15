"""A size-bounded Bloom filter for dropping rows that cannot match before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import broadcast_model

BITS_PER_KEY = 256
# 32 MB. Beyond this capacity the false positive rate rises, but there are never false negatives.
MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets two bits per key, indexed by the low and high halves of its 64-bit hash."""

    bits: np.ndarray

    @classmethod
    def broadcast(cls, hashes: DataFrame) -> Broadcast[BloomFilter]:
        """Build a filter from a single-column DataFrame of hashes and broadcast it."""
        num_bits = min(
            MAX_BITS, 1 << (BITS_PER_KEY * (hashes.count() + 1)).bit_length()
        )
        hash_halves = F.array("hash", F.shiftrightunsigned("hash", 32))
        nonzero_words = (
            hashes.toDF("hash")
            .select(F.explode(hash_halves).alias("half"))
            .groupBy(
                F.shiftright(F.col("half").bitwiseAND(num_bits - 1), 6).alias("cell")
            )
            .agg(F.bit_or(F.expr("shiftleft(1L, int(half & 63))")).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return broadcast_model(hashes, cls(bitset.view(np.uint8)))

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter."""
        low_half_hits = np.flatnonzero(self._is_set(hashes))
        return low_half_hits[self._is_set(hashes[low_half_hits] >> 32)]

    def _is_set(self, hash_halves: np.ndarray) -> np.ndarray:
        bit_indices = hash_halves.view(np.int64) & (8 * len(self.bits) - 1)
        return (
            self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
