"""Bit-sliced Bloom filters that test membership in eight sets per lookup."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each value probes two slots, one derived from each half of its 64-bit hash.
PROBE_SHIFTS = (0, 32)

MAX_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class BitSlicedBloom:
    """Bloom filters packed eight per plane: bit ``b`` of ``planes[p, slot]`` belongs to set ``8 * p + b``."""

    planes: np.ndarray

    @classmethod
    def build(
        cls, members_df: DataFrame, num_sets: int, num_slots: int
    ) -> "BitSlicedBloom":
        """Build the filters from ``set_number`` and ``hash`` columns, collecting only non-zero 64-bit words."""
        shape = (-(-num_sets // 8), num_slots)
        if (
            num_slots < 8
            or num_slots & (num_slots - 1)
            or shape[0] * num_slots > MAX_BYTES
        ):
            raise ValueError(
                f"Filters need a power of two of slots and at most {MAX_BYTES} bytes, not {shape}"
            )
        probes = [
            F.shiftright("hash", shift).bitwiseAND(num_slots - 1)
            for shift in PROBE_SHIFTS
        ]
        bits_df = members_df.select(
            "set_number", F.explode(F.array(*probes)).alias("slot")
        ).selectExpr(
            f"(set_number DIV 8 * {num_slots} + slot) DIV 8 AS word",
            "shiftleft(1L, int(slot % 8 * 8 + set_number % 8)) AS bits",
        )
        words = bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        planes = np.zeros(shape, np.uint8)
        planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()
        return cls(planes)

    def masks(self, hashes: np.ndarray, plane: int = 0) -> np.ndarray:
        """Return a one-byte bitmask per hash indicating which sets in ``plane`` may contain it."""
        table = self.planes[plane]
        first, second = (
            table.take(hashes.view(np.int64) >> shift & (len(table) - 1))
            for shift in PROBE_SHIFTS
        )
        return first & second

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each set's filter from its fill ratio."""
        fill_ratios = [
            np.count_nonzero(plane & (1 << bit)) / len(plane)
            for plane in self.planes
            for bit in range(8)
        ]
        return np.array(fill_ratios) ** len(PROBE_SHIFTS)
