"""Typed access to the tables of one data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):
the feeds (``auth_events``, ``sensor_messages``), the reference tables
(``geo_blocks``, ``geo_locations``, ``country_names``, ``blacklist_rules``,
``ptr_records``) and the stored tables of an earlier ingest
(``stored_attempts``, ``stored_sessions``, ``stored_attackers``,
``stored_pubkeys``, ``attempt_retractions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline import schemas

SCHEMAS = {
    "auth_events": schemas.FEED,
    "sensor_messages": schemas.MESSAGES,
    "geo_blocks": schemas.BLOCKS,
    "geo_locations": schemas.LOCATIONS,
    "country_names": schemas.COUNTRIES,
    "blacklist_rules": schemas.RULES,
    "ptr_records": schemas.PTR,
    "stored_attempts": schemas.ATTEMPTS,
    "stored_sessions": schemas.SESSIONS,
    "stored_attackers": schemas.ATTACKERS,
    "stored_pubkeys": schemas.PUBKEYS,
    "attempt_retractions": schemas.RETRACTIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str) -> None:
    """Register every known table of a data folder as a temporary view, for ad hoc SQL."""
    for name in SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
