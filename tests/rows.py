"""Small hand-built inputs for tests."""

from pyspark.sql import DataFrame, SparkSession

from trapline import schemas

FEED_DEFAULTS = dict(
    msg_type=2, peer="s1", sensor=None, ip="1.2.3.4", client="SSH-2.0-OpenSSH_9", user="u", password="p",
    time=0, key_type=None, fingerprint=None, key_data=None, key_bits=None, success=None,
)


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Feed rows from partial dicts; event ids default to the row position."""
    full = []
    for i, r in enumerate(rows):
        row = dict(FEED_DEFAULTS, event_id=i + 1)
        row.update(r)
        full.append(tuple(row[c] for c in schemas.FEED_COLUMNS))
    return spark.createDataFrame(full, schemas.FEED)


def rules(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(s, u, "test.cfg") for s, u in pairs], schemas.RULES)
