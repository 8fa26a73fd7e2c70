"""Consistency audits and repairs of the stored attackers and sessions.

Each audit returns its findings (a dry run); each repair returns the whole
corrected table. Audits aggregate the attempts per parent first and join the
small aggregate to the parent table, never the other way round.

By default a parent with no attempts is not checked and a NULL counter is
never reported (``include_empty=True`` checks both, with null-safe
comparison). Repairs never change a parent with no attempts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.operators.entities import attacker_rows
from trapline.operators.geo import geolocate

# kind -> (foreign key in attempts, first-time column, last-time column)
KINDS = {
    "attacker": ("attacker_id", "first_seen", "last_seen"),
    "session": ("session_id", "first_attempt", "last_attempt"),
}


def attempt_activity(attempts: DataFrame, kind: str) -> DataFrame:
    """Per parent id: number of attempts and earliest and latest non-NULL date."""
    fk = KINDS[kind][0]
    return attempts.groupBy(F.col(fk).alias("id")).agg(
        F.count(F.lit(1)).alias("computed"),
        F.min("date").alias("computed_first"),
        F.max("date").alias("computed_last"),
    )


def audit_missing_attackers(sessions: DataFrame, attackers: DataFrame) -> DataFrame:
    """Attacker ids used by sessions but absent from the attackers table."""
    used = sessions.select("attacker_id").distinct()
    return used.join(attackers.select(F.col("id").alias("attacker_id")), "attacker_id", "left_anti")


def repair_missing_attackers(sessions: DataFrame, attackers: DataFrame, attempts: DataFrame, blocks: DataFrame, ptr: DataFrame) -> DataFrame:
    """Attackers plus rebuilt rows for missing ids that have attempts (others stay missing)."""
    missing = audit_missing_attackers(sessions, attackers)
    their_attempts = attempts.join(missing, "attacker_id", "left_semi")
    activity = their_attempts.groupBy(F.col("attacker_id").alias("id")).agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.count(F.lit(1)).alias("n_attempts")
    )
    rebuilt = attacker_rows(activity, blocks, ptr)
    return attackers.unionByName(rebuilt.select(*attackers.columns))


def audit_counts(parents: DataFrame, attempts: DataFrame, kind: str, include_empty: bool = False, activity: DataFrame | None = None) -> DataFrame:
    """``(id, stored, computed)`` where the stored attempt counter is wrong."""
    activity = activity if activity is not None else attempt_activity(attempts, kind)
    stored = parents.select("id", F.col("n_attempts").alias("stored"))
    if include_empty:
        joined = stored.join(activity.select("id", "computed"), "id", "left").withColumn(
            "computed", F.coalesce(F.col("computed"), F.lit(0).cast("long"))
        )
        return joined.filter(~F.col("stored").eqNullSafe(F.col("computed"))).select("id", "stored", "computed")
    joined = stored.join(activity.select("id", "computed"), "id")
    return joined.filter(F.col("stored") != F.col("computed")).select("id", "stored", "computed")


def repair_counts(parents: DataFrame, attempts: DataFrame, kind: str, activity: DataFrame | None = None) -> DataFrame:
    """Parents with every counter listed by :func:`audit_counts` overwritten."""
    fixes = audit_counts(parents, attempts, kind, activity=activity).select("id", F.col("computed").alias("_fix"))
    repaired = parents.join(fixes, "id", "left").withColumn(
        "n_attempts", F.when(F.col("_fix").isNotNull(), F.col("_fix")).otherwise(F.col("n_attempts"))
    )
    return repaired.select(*parents.columns)


def _second(col: str) -> F.Column:
    return F.date_trunc("second", F.col(col))


def audit_dates(parents: DataFrame, attempts: DataFrame, kind: str, activity: DataFrame | None = None, include_empty: bool = False) -> DataFrame:
    """Parents whose stored first or last time differs from their attempts' (whole seconds, NULL-aware)."""
    _, first_col, last_col = KINDS[kind]
    activity = activity if activity is not None else attempt_activity(attempts, kind)
    joined = parents.select("id", F.col(first_col).alias("stored_first"), F.col(last_col).alias("stored_last")).join(
        activity.select("id", "computed_first", "computed_last"), "id", "left" if include_empty else "inner"
    )
    differs = ~_second("stored_first").eqNullSafe(_second("computed_first")) | ~_second("stored_last").eqNullSafe(
        _second("computed_last")
    )
    return joined.filter(differs).select("id", "stored_first", "stored_last", "computed_first", "computed_last")


def repair_dates(parents: DataFrame, attempts: DataFrame, kind: str, activity: DataFrame | None = None) -> DataFrame:
    """Parents with both time bounds of every listed row replaced; rows are never split or merged."""
    _, first_col, last_col = KINDS[kind]
    fixes = audit_dates(parents, attempts, kind, activity).select(
        "id", F.lit(True).alias("_fix"), "computed_first", "computed_last"
    )
    repaired = parents.join(fixes, "id", "left")
    repaired = repaired.withColumn(first_col, F.when(F.col("_fix"), F.col("computed_first")).otherwise(F.col(first_col)))
    repaired = repaired.withColumn(last_col, F.when(F.col("_fix"), F.col("computed_last")).otherwise(F.col(last_col)))
    return repaired.select(*parents.columns)


def audit_geolocation(attackers: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(id, ip, old, new)`` where a fresh block lookup disagrees with the stored location."""
    fresh = geolocate(attackers.select(F.col("id").alias("attacker_id")), blocks).withColumnRenamed("attacker_id", "id")
    joined = attackers.select("id", "ip", F.col("loc_id").alias("old")).join(fresh.withColumnRenamed("loc_id", "new"), "id")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select("id", "ip", "old", "new")


def repair_geolocation(attackers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Attackers with every listed location replaced by the fresh one (the default 1 included)."""
    fixes = audit_geolocation(attackers, blocks).select("id", "new")
    repaired = attackers.join(fixes, "id", "left").withColumn(
        "loc_id", F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("loc_id"))
    )
    return repaired.select(*attackers.columns)


def scrub_findings(attempts: DataFrame, sessions: DataFrame, attackers: DataFrame, blocks: DataFrame, level: int = 2) -> DataFrame:
    """Every finding of a dry run as ``(check, id)``; level 1 runs the three fast checks."""
    by_attacker = attempt_activity(attempts, "attacker")
    by_session = attempt_activity(attempts, "session")
    parts = [
        audit_missing_attackers(sessions, attackers).select(F.lit("missing_attacker").alias("check"), F.col("attacker_id").alias("id")),
        audit_counts(attackers, attempts, "attacker", activity=by_attacker).select(F.lit("attacker_count").alias("check"), "id"),
        audit_counts(sessions, attempts, "session", activity=by_session).select(F.lit("session_count").alias("check"), "id"),
    ]
    if level >= 2:
        parts += [
            audit_dates(attackers, attempts, "attacker", by_attacker).select(F.lit("attacker_dates").alias("check"), "id"),
            audit_dates(sessions, attempts, "session", by_session).select(F.lit("session_dates").alias("check"), "id"),
            audit_geolocation(attackers, blocks).select(F.lit("geolocation").alias("check"), "id"),
        ]
    findings = parts[0]
    for part in parts[1:]:
        findings = findings.unionByName(part)
    return findings


def audit_references(attempts: DataFrame, sessions: DataFrame, attackers: DataFrame, blocks: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """``(check, value, n)``: every broken reference between the stored tables, and parents that claim attempts they lack.

    All tables are first reduced to the keys that they name or own, tagged with the
    table that the key belongs to; one aggregate over these then shows which keys are named
    but owned by no row, and which rows nobody names. ``n`` counts the rows concerned. Null
    references are none.
    """
    uses = attempts.groupBy("attacker_id", "session_id", "target").agg(F.count(F.lit(1)).alias("n"))

    def named(df: DataFrame, check: str, table: str, key: str, n: str | None = None) -> DataFrame:
        counted = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("value")).agg(
            (F.count(F.lit(1)) if n is None else F.sum(n)).alias("n"))
        return counted.select(F.lit(table).alias("table"), "value", F.lit(check).alias("check"), "n", F.lit(False).alias("owned"), F.lit(False).alias("claims"))

    def owned(df: DataFrame, table: str, key: str, claims: F.Column) -> DataFrame:
        return df.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("value"), F.lit(None).cast("string").alias("check"),
                         F.lit(None).cast("long").alias("n"), F.lit(True).alias("owned"), claims.alias("claims"))

    def claims(kind: str) -> F.Column:
        _, first, last = KINDS[kind]
        return F.col(first).isNotNull() | F.col(last).isNotNull() | (F.coalesce("n_attempts", F.lit(-1)) != 0)

    no_claims = F.lit(False)
    parts = [
        named(uses, "attempt_attacker", "attacker", "attacker_id", "n"), named(uses, "attempt_session", "session", "session_id", "n"),
        named(sessions, "session_attacker", "attacker", "attacker_id"), named(attackers, "attacker_location", "location", "loc_id"),
        named(blocks, "block_location", "location", "loc_id"), named(locations, "location_country", "country", "country"),
        owned(attackers, "attacker", "id", claims("attacker")), owned(sessions, "session", "id", claims("session")),
        owned(locations, "location", "loc_id", no_claims), owned(countries, "country", "code", no_claims),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    keys = rows.groupBy("table", "value").agg(
        F.max("owned").alias("owned"), F.max("claims").alias("claims"),
        F.collect_list(F.when(F.col("check").isNotNull(), F.struct("check", "n"))).alias("uses"))
    missing = keys.filter("not owned").select("value", F.explode("uses").alias("_use")).select("_use.check", "value", "_use.n")
    by_attempts = F.exists("uses", lambda use: use["check"].startswith("attempt_"))
    empty = keys.filter(F.col("claims") & ~by_attempts).select(F.concat(F.lit("empty_"), "table").alias("check"), "value", F.lit(1).cast("long").alias("n"))
    own = sessions.select(F.col("id").alias("session_id"), F.col("attacker_id").alias("_attacker"), F.col("target").alias("_target"))
    differs = ~F.col("attacker_id").eqNullSafe(F.col("_attacker")) | ~F.col("target").eqNullSafe(F.col("_target"))
    mismatch = uses.join(own, "session_id").filter(differs).groupBy(F.col("session_id").cast("string").alias("value")).agg(F.sum("n").alias("n"))
    return missing.unionByName(empty).unionByName(mismatch.select(F.lit("session_mismatch").alias("check"), "value", "n"))


@dataclass(frozen=True)
class Repaired:
    attackers: DataFrame
    sessions: DataFrame


def scrub_repair(attempts: DataFrame, sessions: DataFrame, attackers: DataFrame, blocks: DataFrame, ptr: DataFrame, level: int = 2) -> Repaired:
    """Apply the repairs in check order, each step seeing the earlier fixes.

    Order: missing attackers, attacker counts, session counts, then (level 2)
    attacker dates, session dates, geolocation. The per-parent attempt
    aggregates are computed once and shared by the count and date steps.
    """
    by_attacker = attempt_activity(attempts, "attacker")
    by_session = attempt_activity(attempts, "session")
    fixed_attackers = repair_missing_attackers(sessions, attackers, attempts, blocks, ptr)
    fixed_attackers = repair_counts(fixed_attackers, attempts, "attacker", by_attacker)
    fixed_sessions = repair_counts(sessions, attempts, "session", by_session)
    if level >= 2:
        fixed_attackers = repair_dates(fixed_attackers, attempts, "attacker", by_attacker)
        fixed_sessions = repair_dates(fixed_sessions, attempts, "session", by_session)
        fixed_attackers = repair_geolocation(fixed_attackers, blocks)
    return Repaired(attackers=fixed_attackers, sessions=fixed_sessions)
