"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Joins never force a broadcast. Spark broadcasts a side only when its size,
# from file statistics at planning time or from the finished shuffle under
# adaptive execution, is below spark.sql.autoBroadcastJoinThreshold; above it
# the join stays a shuffle join. Small reference tables (rules, country
# names) are therefore broadcast, and a large one cannot exhaust memory.


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys together, in as many partitions as ``spark.sql.shuffle.partitions`` says.

    Left to itself, Spark merges shuffled partitions until they reach a size in
    compressed bytes. Ids and times compress so well that one task would then hold
    many times the rows that its memory is meant for.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def top_k(df: DataFrame, value: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (NULL last); ties by ``keys`` ascending, NULL first."""
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def top_k_by(df: DataFrame, by: Sequence[str], value: str, keys: Sequence[str], k: int) -> DataFrame:
    """``top_k`` within each group of ``by``; one pass, no loop over groups."""
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def scale_to_max(value: str, by: Sequence[str] = ()) -> Column:
    """Bar height 0 to 100 relative to the largest ``value`` in the group, halves to even.

    Applied to already aggregated rows (a few hundred per group at most).
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    peak = F.max(F.col(value)).over(w)
    return F.bround(F.try_divide(F.col(value) * 100.0, peak), 0).cast("int")
