"""Explicit schemas of the feeds and stored tables.

Nothing is inferred: every reader applies one of these, so a feed that drifts
fails loudly at the scan instead of silently changing types downstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One record per login attempt (or control message) as sensors send it.
FEED = _schema(
    ("event_id", LongType()),
    ("msg_type", IntegerType()),
    ("peer", StringType()),
    ("sensor", StringType()),
    ("ip", StringType()),
    ("client", StringType()),
    ("user", StringType()),
    ("password", StringType()),
    ("time", LongType()),
    ("key_type", StringType()),
    ("fingerprint", StringType()),
    ("key_data", StringType()),
    ("key_bits", LongType()),
    ("success", BooleanType()),
)

# Raw per-connection message log: name is set only on sensor-name messages.
MESSAGES = _schema(
    ("event_id", LongType()),
    ("conn_id", LongType()),
    ("msg_type", IntegerType()),
    ("peer", StringType()),
    ("name", StringType()),
    ("ip", StringType()),
    ("client", StringType()),
    ("user", StringType()),
    ("password", StringType()),
    ("time", LongType()),
    ("key_type", StringType()),
    ("fingerprint", StringType()),
    ("key_data", StringType()),
    ("key_bits", LongType()),
)

ATTEMPTS = _schema(
    ("id", LongType()),
    ("attacker_id", LongType()),
    ("session_id", LongType()),
    ("user", StringType()),
    ("password", StringType()),
    ("target", StringType()),
    ("date", TimestampType()),
    ("client", StringType()),
    ("success", BooleanType()),
)

SESSIONS = _schema(
    ("id", LongType()),
    ("attacker_id", LongType()),
    ("first_attempt", TimestampType()),
    ("last_attempt", TimestampType()),
    ("target", StringType()),
    ("n_attempts", LongType()),
)

ATTACKERS = _schema(
    ("id", LongType()),
    ("ip", StringType()),
    ("first_seen", TimestampType()),
    ("last_seen", TimestampType()),
    ("dns", StringType()),
    ("notes", StringType()),
    ("loc_id", LongType()),
    ("n_attempts", LongType()),
)

PUBKEYS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("fingerprint", StringType()),
    ("data", StringType()),
    ("bits", LongType()),
)

KEY_LINKS = _schema(("attempt_id", LongType()), ("pubkey_id", LongType()))

BLOCKS = _schema(("start_ip", LongType()), ("end_ip", LongType()), ("loc_id", LongType()))

LOCATIONS = _schema(
    ("loc_id", LongType()),
    ("country", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("metro_code", LongType()),
    ("area_code", IntegerType()),
)

COUNTRIES = _schema(("code", StringType()), ("country", StringType()))

RULES = _schema(("sensor", StringType()), ("user", StringType()), ("source", StringType()))

PTR = _schema(("ip", StringType()), ("dns", StringType()))

RETRACTIONS = _schema(
    ("attempt_id", LongType()),
    ("requested_at", TimestampType()),
    ("reason", StringType()),
)

# Column order of each stored table, used when writing and comparing.
ATTEMPT_COLUMNS = ATTEMPTS.fieldNames()
SESSION_COLUMNS = SESSIONS.fieldNames()
ATTACKER_COLUMNS = ATTACKERS.fieldNames()
PUBKEY_COLUMNS = PUBKEYS.fieldNames()
FEED_COLUMNS = FEED.fieldNames()
