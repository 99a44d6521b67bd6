"""Bitmaps of hashed items that every task can ask, of a bounded size however many items there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import saved

#: Bits in a row of the bitmap aggregate.
ROW_BITS = 32768


class Marks:
    """A bitmap of items by the low bits of both halves of their hashes, held once by each executor.

    Items that share both bits with marked ones count as marked, so users must bear with a few too many.
    """

    def __init__(self, keys: DataFrame, most_bits: int, earlier: Marks | None = None):
        """Mark each ``key``, besides those marked ``earlier``, with 16 bits a key as far as ``most_bits`` allow."""
        keys = saved(keys.select("key"))
        bits = min(most_bits, max(ROW_BITS, 1 << (16 * keys.count()).bit_length()))
        bit = F.pmod("half", F.lit(bits)) + 1
        halves = keys.select(F.explode(F.array("key", F.shiftrightunsigned("key", 32))).alias("half"))
        rows = (halves.select(F.bitmap_bucket_number(bit).alias("row"), F.bitmap_bit_position(bit).alias("at"))
                .groupBy("row").agg(F.bitmap_construct_agg("at").alias("marks")).collect())  # at most ``bits`` in all
        marks = np.zeros(bits // 8, np.uint8)
        for r in rows:
            marks[(r["row"] - 1) * ROW_BITS // 8:][:ROW_BITS // 8] = np.frombuffer(r["marks"], np.uint8)
        self.bits, self.earlier, self.shared = np.uint64(bits - 1), earlier, keys.sparkSession.sparkContext.broadcast(marks)

    def _marked(self, halves: np.ndarray) -> np.ndarray:
        place = halves & self.bits
        return self.shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = self._marked(hashes)
        found[found] = self._marked(hashes[found] >> np.uint64(32))
        return found | self.earlier.has(hashes) if self.earlier else found
