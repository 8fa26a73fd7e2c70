"""Jobs over the raw feeds: validation, cleaning, sessions and entity tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.functions import epoch_to_ts
from trapline.operators import clean, entities, geo, sessions
from trapline.operators.common import deal_out
from trapline.plans.settings import SESSION_GAP
from trapline.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "auth_events"), read_table(spark, root, "blacklist_rules")


def accepted(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """Accepted attempts, one row per event id, normalised; with ``fields``, only those are shuffled beside the id."""
    feed, rules = _feed(spark, root)
    attempts = clean.accepted_attempts(feed, rules)
    return clean.dedupe_records(attempts if fields is None else attempts.select("event_id", *fields))


POINT_FIELDS = ["event_id", "attacker_id", "target", "time"]
TRY_FIELDS = [*POINT_FIELDS, "msg_type", "user", "password"]
ATTEMPT_FIELDS = [*TRY_FIELDS, "client", "success"]


def accepted_by_chunk(spark: SparkSession, root: str, gap: int = SESSION_GAP, fields: list[str] = POINT_FIELDS) -> DataFrame:
    """Accepted attempts hash-partitioned by attacker, sensor and time chunk (column ``_chunk``), one row per event id.

    Only ``fields`` travel through the shuffle. Replayed copies are identical
    rows, so they meet in the same partition; removing them, reducing to
    session points and joining session labels back all reuse this partitioning.
    """
    feed, rules = _feed(spark, root)
    acc = clean.accepted_attempts(feed, rules).select(*fields, sessions.time_chunk("time", gap).alias("_chunk"))
    return deal_out(acc, *sessions.POINT_KEYS).distinct()


@dataclass(frozen=True)
class Sessionized:
    attempts: DataFrame  # accepted attempts with session_id
    points: DataFrame  # labelled points, one per attacker, sensor and time chunk


def sessionized(spark: SparkSession, root: str, gap: int = SESSION_GAP, fields: list[str] = POINT_FIELDS) -> Sessionized:
    """Accepted attempts (``fields`` and their date) with event-time session ids."""
    acc = accepted_by_chunk(spark, root, gap, fields)
    points = sessions.label_points(sessions.session_points(acc), gap)
    attempts = sessions.label_attempts(acc, points).drop("_chunk").withColumn("date", epoch_to_ts("time"))
    return Sessionized(attempts=attempts, points=points)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    feed, rules = _feed(spark, root)
    return clean.validate_events(feed, rules)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return clean.normalize_events(read_table(spark, root, "auth_events"))


def filter_blacklist(spark: SparkSession, root: str) -> DataFrame:
    feed, rules = _feed(spark, root)
    return clean.filter_blacklist(clean.dedupe_records(feed), rules)


def merge_blacklists(spark: SparkSession, root: str) -> DataFrame:
    return clean.merge_blacklists(read_table(spark, root, "blacklist_rules"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return clean.ingest_counts(validate_events(spark, root))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    return clean.route_messages(read_table(spark, root, "sensor_messages"))


def resolve_sensor(spark: SparkSession, root: str) -> DataFrame:
    return clean.resolve_sensor(read_table(spark, root, "sensor_messages")).select("event_id", "conn_id", "sensor")


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return clean.union_feeds(read_table(spark, root, "auth_events"), read_table(spark, root, "sensor_messages"))


def extract_keys(spark: SparkSession, root: str) -> DataFrame:
    return entities.extract_keys(accepted(spark, root))


def build_pubkeys(spark: SparkSession, root: str) -> DataFrame:
    return entities.build_pubkeys(extract_keys(spark, root))


def link_attempt_keys(spark: SparkSession, root: str) -> DataFrame:
    return entities.link_attempt_keys(extract_keys(spark, root), read_table(spark, root, "stored_pubkeys"))


def geolocate_attackers(spark: SparkSession, root: str) -> DataFrame:
    feed, rules = _feed(spark, root)
    ids = clean.accepted_attempts(feed, rules).select("attacker_id").distinct()
    return geo.geolocate(ids, read_table(spark, root, "geo_blocks"))


def attach_dns(spark: SparkSession, root: str) -> DataFrame:
    feed, rules = _feed(spark, root)
    ips = clean.accepted_attempts(feed, rules).select("ip").distinct()
    return geo.attach_dns(ips, read_table(spark, root, "ptr_records")).select("ip", "dns")


def build_attackers(spark: SparkSession, root: str) -> DataFrame:
    return entities.build_attackers(
        accepted(spark, root, ["attacker_id", "date"]), read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records")
    )


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    return sessionized(spark, root).attempts.select("event_id", "attacker_id", "target", "date", "session_id")


def sessionize_arrival(spark: SparkSession, root: str) -> DataFrame:
    acc = accepted(spark, root, ["attacker_id", "target", "time", "date"])
    return sessions.sessionize_arrival(acc).select("event_id", "attacker_id", "target", "date", "session_id")


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions_from_points(sessionized(spark, root).points)


def build_attempts(spark: SparkSession, root: str) -> DataFrame:
    return entities.build_attempts(sessionized(spark, root, fields=ATTEMPT_FIELDS).attempts)


def latest_session(spark: SparkSession, root: str) -> DataFrame:
    return sessions.latest_session(read_table(spark, root, "stored_sessions")).select(
        "attacker_id", "target", "id", "last_attempt"
    )


def key_events(spark: SparkSession, root: str) -> DataFrame:
    """Key attempts with non-NULL fingerprint, with attacker, target and date."""
    acc = accepted(spark, root)
    keys = acc.filter(F.col("msg_type") == clean.PUBKEY).select(
        "event_id", "attacker_id", "target", "date", "key_type", "key_bits", "key_data",
        entities.key_fingerprint().alias("fingerprint"),
    )
    return keys.filter(F.col("fingerprint").isNotNull())
