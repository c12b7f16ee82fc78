"""Table access and join helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest estimated size of a join side that is sent to every executor.
BROADCAST_BYTES = 32 << 20
#: Bits of a filter, however many values it holds.
FILTER_BITS = 1 << 27


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_measured(big: DataFrame, small: DataFrame, on, how: str, row_bytes: int | Column) -> DataFrame:
    """Join, broadcasting `small` only if its measured size fits in BROADCAST_BYTES.

    row_bytes is the size of a row, or a column that holds it.  `small` should
    be a written table, so that measuring it is cheap.  A larger side is
    shuffled, and adaptive execution splits its skewed partitions.
    """
    size = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    fits = (small.agg(F.sum(size.cast("long"))).first()[0] or 0) <= BROADCAST_BYTES
    return big.join(F.broadcast(small) if fits else small, on, how)


def filter_bits(hashes: DataFrame) -> np.ndarray:
    """A filter of the hashes in the one column of a table: it lets all of them pass, and some others.

    It has FILTER_BITS bits whatever the table's size, so it can be sent to every executor.
    """
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1)).alias("place")
    cells = hashes.select(place).selectExpr("place >> 6 cell", "shiftleft(1L, cast(place & 63 as int)) bit")
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, dtype=np.int64)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return bits


def passes_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among those that the filter was made of."""
    place = hashes.view(np.int64) & (FILTER_BITS - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1
