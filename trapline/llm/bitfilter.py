"""A membership filter of fixed size, for dropping most rows before a shuffle.

The filter has one bit per slot of a hashed value. It never rejects a member, so
an exact join afterwards gives the same rows with or without it; when a table
outgrows it, fewer rows are dropped and nothing else changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.llm.wordarrays import mix

# 2^25 bits are 4 MB, whatever the number of members.
FILTER_BITS = 25


def slots(values: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    return mix(values.view(np.uint64)) >> np.uint64(64 - bits)


def build_filter(members: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast filter over a long column. Executors fold members into 4 kB pieces; only those reach the driver."""

    def run(batches):
        for batch in batches:
            values = batch[0].drop_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(slots(values, bits).astype(np.int64) + 1)], ["slot"])

    # Pieces and positions count from 1.
    hashed = members.select(F.col(column).cast("long")).mapInArrow(run, "slot long")
    pieces = hashed.groupBy(F.expr("bitmap_bucket_number(slot)").alias("piece")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    table = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for piece, found in pieces.collect():
        table[(piece - 1) * len(found):piece * len(found)] = np.frombuffer(found, np.uint8)
    return members.sparkSession.sparkContext.broadcast(table)


def matches(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True where a value may be a member; never false for one."""
    at = slots(values, int(np.log2(len(table))) + 3)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
