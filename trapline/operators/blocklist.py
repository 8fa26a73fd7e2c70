"""The shortest list of network prefixes that covers a set of IPv4 addresses exactly.

A prefix of length p covers 2^(32 - p) addresses that start at a multiple of their
number. An unbroken run of addresses is covered best by the largest such blocks that fit,
and those follow from the run's bounds alone: from the last border that the run crosses,
blocks go down to its start by the binary digits of that distance, and up to its end
likewise. Each address thus finds its own prefix from the bounds of its run, without
merging prefixes step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions import id_to_ip

ADDRESS_BITS = 32
# Runs are first found within blocks of 2^16 addresses, which bounds every window.
CHUNK_BITS = 16


def address_runs(addresses: DataFrame) -> DataFrame:
    """Add ``run_first`` and ``run_last``, the bounds of the unbroken run that each distinct ``id`` belongs to."""
    chunk = F.shiftright("id", CHUNK_BITS)
    in_chunk = Window.partitionBy("_chunk").orderBy("id")
    # Within a run, address and row number grow together.
    local = addresses.withColumn("_chunk", chunk).withColumn("_run", F.col("id") - F.row_number().over(in_chunk))
    whole_run = Window.partitionBy("_chunk", "_run")
    local = local.withColumn("run_first", F.min("id").over(whole_run)).withColumn("run_last", F.max("id").over(whole_run))

    # Only runs that reach a border of their chunk can go on beyond it: two for each of the 2^16 chunks at most.
    size = 1 << CHUNK_BITS
    at_border = (F.pmod("run_first", F.lit(size)) == 0) | (F.pmod("run_last", F.lit(size)) == size - 1)
    border = local.filter((F.col("id") == F.col("run_first")) & at_border).select("_chunk", "_run", "run_first", "run_last")
    in_order = Window.orderBy("run_first")
    starts = F.coalesce(F.col("run_first") != F.lag("run_last").over(in_order) + 1, F.lit(True)).cast("int")
    joined = border.withColumn("_starts", starts).withColumn("_group", F.sum("_starts").over(in_order))
    group = Window.partitionBy("_group")
    joined = joined.select(
        "_chunk", "_run", F.min("run_first").over(group).alias("_first"), F.max("run_last").over(group).alias("_last"))
    return local.join(joined, ["_chunk", "_run"], "left").withColumns({
        "run_first": F.coalesce("_first", "run_first"), "run_last": F.coalesce("_last", "run_last"),
    }).drop("_chunk", "_run", "_first", "_last")


def _highest_bit(number: Column) -> Column:
    """Position of the highest binary digit that is 1, 0 for the lowest place."""
    return F.length(F.bin(number)) - 1


def prefix_bits(address: Column, first: Column, last: Column) -> Column:
    """How many low bits are free in the prefix that covers an address of the run from ``first`` to ``last``."""
    end = last + 1
    border_bits = _highest_bit(first.bitwiseXOR(end))
    border = F.call_function("shiftleft", F.call_function("shiftright", end, border_bits), border_bits)
    below = _highest_bit((border - first).bitwiseXOR(border - 1 - address))
    above = _highest_bit((end - border).bitwiseXOR(address - border))
    return F.when(address < border, below).otherwise(above)


def firewall_blocklist(attempts: DataFrame) -> DataFrame:
    """``(network, first_ip, last_ip, attempts, last_seen)``: the smallest set of prefixes that covers exactly the attackers.

    ``attempts`` has an ``attacker_id`` and a ``date`` for every attempt; ids that are no IPv4
    address are left out. Prefixes never overlap, and no two of them could be written as one.
    """
    active = attempts.filter(F.col("attacker_id").between(0, (1 << ADDRESS_BITS) - 1)).groupBy(F.col("attacker_id").alias("id")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("date").alias("last_seen"))
    free = address_runs(active).withColumn("_free", prefix_bits(F.col("id"), F.col("run_first"), F.col("run_last")))
    start = F.call_function("shiftleft", F.call_function("shiftright", F.col("id"), F.col("_free")), F.col("_free"))
    prefixes = free.groupBy(start.alias("first_ip"), "_free").agg(F.sum("attempts").alias("attempts"), F.max("last_seen").alias("last_seen"))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_free"))
    return prefixes.select(
        F.concat(id_to_ip("first_ip"), F.lit("/"), (ADDRESS_BITS - F.col("_free")).cast("string")).alias("network"),
        "first_ip", (F.col("first_ip") + size - 1).alias("last_ip"), "attempts", "last_seen")
