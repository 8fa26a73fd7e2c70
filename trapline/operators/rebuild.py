"""Sessions and attackers made anew from nothing but the stored attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.operators import sessions
from trapline.operators.entities import attacker_rows

MICROSECONDS = 1_000_000


def relabel_attempts(attempts: DataFrame, gap: int = sessions.DEFAULT_GAP) -> DataFrame:
    """Attempts with new session ids: dated ones by their silences, each undated one a session of its own."""
    dated = attempts.filter(F.col("date").isNotNull()).drop("session_id").withColumns({"time": F.unix_micros("date"), "event_id": F.col("id")})
    labelled = sessions.sessionize_events(dated, gap * MICROSECONDS, 86400 * MICROSECONDS)
    undated = attempts.filter(F.col("date").isNull()).withColumn("session_id", F.col("id"))
    return labelled.select(*attempts.columns).unionByName(undated)


def rebuild_attackers(attempts: DataFrame, stored: DataFrame, blocks: DataFrame, ptr: DataFrame) -> DataFrame:
    """One row per attacker of the attempts; host name and notes of known attackers are kept."""
    activity = attempts.groupBy(F.col("attacker_id").alias("id")).agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.count(F.lit(1)).alias("n_attempts"))
    known = stored.select("id", F.struct("dns", "notes").alias("_known"))
    rows = attacker_rows(activity, blocks, ptr).join(known, "id", "left")
    is_known = F.col("_known").isNotNull()
    return rows.withColumns({
        "dns": F.when(is_known, F.col("_known.dns")).otherwise(F.col("dns")),
        "notes": F.when(is_known, F.col("_known.notes")).otherwise(F.col("notes")),
    }).drop("_known")
