"""Entity tables built from accepted attempts: attempts, attackers, keys and key links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions import id_to_ip
from trapline.operators.clean import PASSWORD, PUBKEY
from trapline.operators.geo import attach_dns, geolocate


def build_attempts(sessionized: DataFrame) -> DataFrame:
    """Attempt fact rows: sensor as ``target``, banner as ``client``, NULL password on key attempts."""
    return sessionized.select(
        F.col("event_id").alias("id"),
        "attacker_id",
        "session_id",
        "user",
        F.when(F.col("msg_type") == PASSWORD, F.col("password")).alias("password"),
        "target",
        "date",
        "client",
        F.coalesce(F.col("success"), F.lit(False)).alias("success"),
    )


def attacker_rows(activity: DataFrame, blocks: DataFrame, ptr: DataFrame) -> DataFrame:
    """Attacker rows from per-address activity ``(id, first_seen, last_seen, n_attempts)``.

    Location and host name are looked up once per address.
    """
    located = activity.join(geolocate(activity.select(F.col("id").alias("attacker_id")), blocks), F.col("id") == F.col("attacker_id")).drop("attacker_id")
    named = attach_dns(located.withColumn("ip", id_to_ip("id")), ptr)
    return named.select(
        "id", "ip", "first_seen", "last_seen", "dns", F.lit("").alias("notes"), "loc_id", "n_attempts"
    )


def build_attackers(attempts: DataFrame, blocks: DataFrame, ptr: DataFrame) -> DataFrame:
    """One row per source address across all sensors: first and last seen, count, location, host name."""
    activity = attempts.groupBy(F.col("attacker_id").alias("id")).agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.count(F.lit(1)).alias("n_attempts")
    )
    return attacker_rows(activity, blocks, ptr)


def key_fingerprint() -> F.Column:
    """Given fingerprint, else the hex MD5 of the base64-decoded blob (NULL if not base64)."""
    decoded = F.try_to_binary(F.col("key_data"), F.lit("base64"))
    return F.coalesce(F.col("fingerprint"), F.md5(decoded))


def extract_keys(accepted: DataFrame) -> DataFrame:
    """Public-key attempts with algorithm, size, blob and fingerprint."""
    return accepted.filter(F.col("msg_type") == PUBKEY).select(
        "event_id", "key_type", "key_bits", "key_data", key_fingerprint().alias("fingerprint")
    )


def build_pubkeys(keys: DataFrame) -> DataFrame:
    """One row per fingerprint; attributes come from its first arrival (smallest event id)."""
    first = F.min_by(F.struct("event_id", "key_type", "key_data", "key_bits"), F.col("event_id"))
    return keys.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(first.alias("_k")).select(
        F.col("_k.event_id").alias("id"),
        F.col("_k.key_type").alias("name"),
        "fingerprint",
        F.col("_k.key_data").alias("data"),
        F.col("_k.key_bits").alias("bits"),
    )


def link_attempt_keys(keys: DataFrame, stored_pubkeys: DataFrame | None = None) -> DataFrame:
    """``(attempt_id, pubkey_id)``: the stored key with the same fingerprint, else the new key's id."""
    with_fp = keys.filter(F.col("fingerprint").isNotNull())
    new_ids = with_fp.groupBy("fingerprint").agg(F.min("event_id").alias("_new_id"))
    linked = with_fp.join(new_ids, "fingerprint")
    pubkey = F.col("_new_id")
    if stored_pubkeys is not None:
        stored = stored_pubkeys.select(F.col("fingerprint"), F.col("id").alias("_stored_id"))
        linked = linked.join(stored, "fingerprint", "left")
        pubkey = F.coalesce(F.col("_stored_id"), F.col("_new_id"))
    return linked.select(F.col("event_id").alias("attempt_id"), pubkey.alias("pubkey_id"))
