"""Geolocation: address ranges to locations, reverse DNS, geographic star joins.

Range lookup is an equi-join on an address prefix with the range test as a
residual. Each block is expanded into the /``prefix_bits`` prefixes it
covers, so the join never degenerates into a nested loop, and only distinct
addresses are looked up, never individual attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_LOCATION = 1


def geolocate(
    addresses: DataFrame,
    blocks: DataFrame,
    id_col: str = "attacker_id",
    default: int = DEFAULT_LOCATION,
    prefix_bits: int = 16,
) -> DataFrame:
    """One row per address id: ``loc_id`` of the block containing it.

    Both block ends are inclusive. Among overlapping blocks the narrowest
    wins, then the lowest ``start_ip``, then the lowest ``loc_id``; an address
    in no block gets ``default``. Returns ``(id_col, loc_id)``.
    """
    shift = 32 - prefix_bits
    expanded = blocks.select(
        F.col("start_ip").alias("_start"),
        F.col("end_ip").alias("_end"),
        F.col("loc_id").alias("_loc"),
        F.explode(F.sequence(F.shiftright("start_ip", shift), F.shiftright("end_ip", shift))).alias("_prefix"),
    )
    probes = addresses.select(F.col(id_col).alias("_id")).withColumn("_prefix", F.shiftright("_id", shift))
    hits = probes.join(
        expanded,
        (probes["_prefix"] == expanded["_prefix"]) & probes["_id"].between(expanded["_start"], expanded["_end"]),
        "left",
    )
    choice = F.when(
        F.col("_loc").isNotNull(),
        F.struct((F.col("_end") - F.col("_start")).alias("width"), F.col("_start"), F.col("_loc")),
    )
    best = hits.groupBy("_id").agg(F.min(choice).alias("_best"))
    return best.select(
        F.col("_id").alias(id_col), F.coalesce(F.col("_best._loc"), F.lit(default)).cast("long").alias("loc_id")
    )


def dns_names(ptr: DataFrame) -> DataFrame:
    """One host name per address: the smallest non-NULL name (binary order)."""
    return ptr.filter(F.col("dns").isNotNull()).groupBy("ip").agg(F.min("dns").alias("dns"))


def attach_dns(addresses: DataFrame, ptr: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``dns`` to rows keyed by a dotted address; empty string when there is no name."""
    names = dns_names(ptr).withColumnRenamed("ip", "_ptr_ip")
    joined = addresses.join(names, addresses[ip_col] == names["_ptr_ip"], "left").drop("_ptr_ip")
    return joined.withColumn("dns", F.coalesce(F.col("dns"), F.lit("")))
