"""Cleaning the raw feeds: routing, sensor names, validation, blacklist, normalisation.

A feed record is either accepted (it becomes an attempt) or rejected with the
first applicable reason. Rejected records never reach a table; they are kept
with their reason for a quarantine and for the per-sensor ingest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions import epoch_to_ts, fold, ip_to_id, is_canonical_ipv4
from trapline.operators.common import deal_out
from trapline.operators.scan import running_last_value

PASSWORD, PUBKEY = 2, 3
CONTROL_TYPES = (0, 1, 10, 11, 16)
SENSOR_NAME = 1
ALL_SENSORS = "*"
UNKNOWN = "unknown"

# Reasons in the order they are tested; the first that applies is reported.
MALFORMED = "malformed"
UNKNOWN_TYPE = "unknown_type"
MISSING_FIELD = "missing_field"
BAD_IP = "bad_ip"
TOO_LONG = "too_long"
BLACKLISTED = "blacklisted"

# Column widths of the stored tables, checked only with enforce_widths=True.
WIDTHS = {"user": 64, "password": 64, "client": 128, "key_type": 16, "fingerprint": 32}


def dedupe_records(feed: DataFrame) -> DataFrame:
    """One row per record: replayed deliveries repeat a row exactly, event_id included.

    ``distinct`` rather than ``dropDuplicates``: copies are identical in every
    column, and ``distinct`` stays a deterministic hash aggregate, so Spark
    can reuse its shuffle wherever the result is read more than once.

    Rows are dealt out before they are compared. Few are copies, so comparing
    them while reading would only hold every row of a file split in memory.
    """
    return deal_out(feed, *feed.columns).distinct()


def sender(df: DataFrame) -> F.Column:
    """Certificate name of the sending sensor, ``unknown`` when absent."""
    return F.coalesce(F.col("peer"), F.lit(UNKNOWN))


def target_name(df: DataFrame) -> F.Column:
    """Folded sensor name: announced name, else certificate name, else ``unknown``."""
    return fold(F.coalesce(F.col("sensor"), F.col("peer"), F.lit(UNKNOWN)))


def merge_blacklists(*rules: DataFrame) -> DataFrame:
    """Distinct ``(sensor, user)`` rules from any number of rule tables (exact comparison)."""
    merged = rules[0].select("sensor", "user")
    for more in rules[1:]:
        merged = merged.unionByName(more.select("sensor", "user"))
    return merged.distinct()


def _rule_sides(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct = merge_blacklists(rules).filter(F.col("user").isNotNull())
    everywhere = distinct.filter(F.col("sensor") == ALL_SENSORS).select(F.col("user").alias("_rule_user")).distinct()
    per_sensor = distinct.filter(F.col("sensor") != ALL_SENSORS).select(
        F.col("sensor").alias("_rule_sensor"), F.col("user").alias("_rule_user")
    )
    return everywhere, per_sensor


def filter_blacklist(events: DataFrame, rules: DataFrame, on: str = "peer") -> DataFrame:
    """Drop records whose user is listed for the sending sensor or for every sensor.

    Matching is exact (case, spaces and accents matter) against the
    certificate name (``on="peer"``, NULL read as ``unknown``) or the announced
    name (``on="sensor"``). Both rule sides are anti joins; a small rule table
    is broadcast by Spark's size-based join selection, so the feed is not
    shuffled for it.
    """
    everywhere, per_sensor = _rule_sides(rules)
    who = F.coalesce(F.col(on), F.lit(UNKNOWN)) if on == "peer" else F.col(on)
    kept = events.join(everywhere, events["user"] == everywhere["_rule_user"], "left_anti")
    kept = kept.join(
        per_sensor,
        (kept["user"] == per_sensor["_rule_user"]) & (who == per_sensor["_rule_sensor"]),
        "left_anti",
    )
    return kept


def _blacklist_flag(events: DataFrame, rules: DataFrame) -> DataFrame:
    everywhere, per_sensor = _rule_sides(rules)
    everywhere = everywhere.withColumn("_any", F.lit(True))
    per_sensor = per_sensor.withColumn("_own", F.lit(True))
    flagged = events.join(everywhere, events["user"] == everywhere["_rule_user"], "left").drop("_rule_user")
    flagged = flagged.join(
        per_sensor,
        (flagged["user"] == per_sensor["_rule_user"])
        & (F.coalesce(flagged["peer"], F.lit(UNKNOWN)) == per_sensor["_rule_sensor"]),
        "left",
    ).drop("_rule_user", "_rule_sensor")
    return flagged.withColumn(
        "_blacklisted", F.coalesce(F.col("_any"), F.lit(False)) | F.coalesce(F.col("_own"), F.lit(False))
    ).drop("_any", "_own")


def reject_reason(enforce_widths: bool = False) -> F.Column:
    """The first applicable reject reason of a feed row, NULL when it is accepted.

    Expects the ``_blacklisted`` flag added by :func:`validate_events`.
    """
    t = F.col("msg_type")
    missing = (
        F.col("ip").isNull()
        | F.col("user").isNull()
        | F.col("client").isNull()
        | F.col("time").isNull()
        | ((t == PASSWORD) & F.col("password").isNull())
        | ((t == PUBKEY) & (F.col("key_type").isNull() | F.col("key_data").isNull() | F.col("key_bits").isNull()))
    )
    reason = (
        F.when(t.isNull(), F.lit(MALFORMED))
        .when(~t.isin(PASSWORD, PUBKEY), F.lit(UNKNOWN_TYPE))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~is_canonical_ipv4("ip"), F.lit(BAD_IP))
    )
    if enforce_widths:
        too_long = F.lit(False)
        for name, width in WIDTHS.items():
            too_long = too_long | F.coalesce(F.length(name) > width, F.lit(False))
        too_long = too_long | (F.length(target_name(None)) > 15)
        reason = reason.when(too_long, F.lit(TOO_LONG))
    return reason.when(F.col("_blacklisted"), F.lit(BLACKLISTED))


def validate_events(
    feed: DataFrame, rules: DataFrame, enforce_widths: bool = False, dedupe: bool = True
) -> DataFrame:
    """Classify every record as accepted (``reject_reason`` NULL) or rejected.

    Reasons, first match wins: ``malformed`` (no message type), ``unknown_type``,
    ``missing_field``, ``bad_ip`` (not a canonical dotted quad), ``too_long``
    (only with ``enforce_widths``), ``blacklisted``. Bad records never fail
    the job. With ``dedupe`` (the default) replayed copies count once.
    """
    records = dedupe_records(feed) if dedupe else feed
    flagged = _blacklist_flag(records, rules)
    return flagged.withColumn("reject_reason", reject_reason(enforce_widths)).drop("_blacklisted")


def normalize(records: DataFrame) -> DataFrame:
    """Add ``attacker_id``, ``target`` and ``date`` to feed rows (all columns kept)."""
    return records.select(
        "*",
        ip_to_id("ip").alias("attacker_id"),
        target_name(records).alias("target"),
        epoch_to_ts("time").alias("date"),
    )


def normalize_events(feed: DataFrame) -> DataFrame:
    """Attacker id, folded target and UTC timestamp of every record with a usable address."""
    records = dedupe_records(feed).filter(is_canonical_ipv4("ip"))
    return records.select(
        "event_id",
        ip_to_id("ip").alias("attacker_id"),
        sender(records).alias("peer"),
        target_name(records).alias("target"),
        epoch_to_ts("time").alias("date"),
        "user",
        "password",
        "client",
    )


def accepted_attempts(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Accepted attempts, one per record, normalised (not yet deduplicated across copies).

    Validation is narrow when the rule table is broadcast, so callers choose where
    the single shuffle that removes replayed copies happens.
    """
    valid = validate_events(feed, rules, dedupe=False)
    return normalize(valid.filter(F.col("reject_reason").isNull()).drop("reject_reason"))


def ingest_counts(validated: DataFrame) -> DataFrame:
    """Records per folded sensor name and reject reason (NULL reason = accepted)."""
    return validated.groupBy(target_name(validated).alias("target"), F.col("reject_reason")).agg(
        F.count(F.lit(1)).alias("n")
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Classify each message: ``password``, ``key``, ``control`` or ``unknown``."""
    t = F.col("msg_type")
    route = (
        F.when(t == PASSWORD, "password")
        .when(t == PUBKEY, "key")
        .when(t.isin(*CONTROL_TYPES), "control")
        .otherwise("unknown")
    )
    return messages.select("event_id", "conn_id", "msg_type", route.alias("route"))


def resolve_sensor(messages: DataFrame, chunk_events: int = 1 << 20) -> DataFrame:
    """Give each attempt message the sensor name in force on its connection.

    The name is that of the latest earlier name message on the connection,
    else the certificate name, else ``unknown``. One connection can carry a
    large share of the log, so the running "latest name" is computed per
    event-id range and carried across ranges (see ``running_last_value``).
    All message columns are kept; ``sensor`` is added.
    """
    named = messages.withColumn(
        "_name", F.when((F.col("msg_type") == SENSOR_NAME) & F.col("name").isNotNull(), F.col("name"))
    ).withColumn("_chunk", F.floor(F.col("event_id") / chunk_events))
    resolved = running_last_value(named, ["conn_id"], "_chunk", "event_id", "_name", "_announced")
    return (
        resolved.filter(F.col("msg_type").isin(PASSWORD, PUBKEY))
        .withColumn("sensor", F.coalesce(F.col("_announced"), F.col("peer"), F.lit(UNKNOWN)))
        .drop("_name", "_chunk", "_announced")
    )


def union_feeds(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Bag union of the attempt feed and the attempts of the message log (nothing deduplicated)."""
    from_log = resolve_sensor(messages).withColumn("success", F.lit(None).cast("boolean"))
    return feed.unionByName(from_log.select(*feed.columns))

