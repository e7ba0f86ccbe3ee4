"""A size-capped Bloom filter, built with a Spark aggregation and probed on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

MAX_BYTES = 2**25

# A key's low bits select a 64-bit cell. The six bits at each shift select a bit within that cell.
_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """Bloom filter with no false negatives. False positives increase once it hits `MAX_BYTES`."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        n_cells = min(1 << table.count().bit_length(), MAX_BYTES // 8)
        key = col(column)
        mask = lit(0).cast("long")
        for shift in _SHIFTS:
            bit_idx = shiftright(key, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_idx)
            )
        by_cell = table.groupBy(key.bitwiseAND(n_cells - 1).alias("cell"))
        cell_masks = by_cell.agg(bit_or(mask).alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that the filter might contain."""
        keys = keys.view(np.int64)
        cells = self.cells[keys & len(self.cells) - 1]
        might_contain = np.ones(len(keys), np.int64)
        for shift in _SHIFTS:
            might_contain &= cells >> (keys >> shift & 63)
        return np.flatnonzero(might_contain)
