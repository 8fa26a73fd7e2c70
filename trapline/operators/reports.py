"""Report DataFrames over the stored tables.

Global reports read attacker counters; per-sensor reports read session
counters, so counter drift shows until it is repaired. Geographic joins are
inner: dangling ids drop out, and reports that name countries also drop
codes missing from the country table. Per-sensor reports cover all selected
sensors in one pass; nothing loops over sensors.

Every report aggregates before it joins: attempts are reduced to counts per
key first, and only the small aggregates meet the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions import fold, utc_hour, utc_weekday
from trapline.operators.common import scale_to_max, top_k, top_k_by

DAY = 86400
RECENT_DAYS = 200
ALIVE_DAYS = 2
# Labels of the weekday histogram, Monday first.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def cutoff(as_of: int, days: int) -> F.Column:
    return F.timestamp_seconds(F.lit(as_of - days * DAY))


def target_status(sessions: DataFrame, as_of: int, recent_days: int = RECENT_DAYS, alive_days: int = ALIVE_DAYS) -> DataFrame:
    """``(target, recent, alive)``: 1 when the sensor's latest session end is strictly after each cutoff."""
    latest = sessions.groupBy("target").agg(F.max("last_attempt").alias("_last"))

    def after(days: int) -> F.Column:
        return F.coalesce((F.col("_last") > cutoff(as_of, days)).cast("int"), F.lit(0))

    return latest.select("target", after(recent_days).alias("recent"), after(alive_days).alias("alive"))


def selected_targets(sessions: DataFrame, as_of: int, scope: str, recent_days: int = RECENT_DAYS, alive_days: int = ALIVE_DAYS) -> DataFrame:
    """Sensors of a scope: ``recent``, ``alive`` or ``all``."""
    status = target_status(sessions, as_of, recent_days, alive_days)
    if scope == "all":
        return status.select("target")
    return status.filter(F.col(scope) == 1).select("target")


def scope_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the rows of the selected sensors (semi join; the sensor list is tiny)."""
    return df.join(targets, "target", "left_semi")


def recent_attempts(attempts: DataFrame, as_of: int, days: int = RECENT_DAYS, target: str | None = None) -> DataFrame:
    """Attempts strictly after ``as_of - days``; NULL dates dropped; optionally one sensor (exact)."""
    kept = attempts.filter(F.col("date") > cutoff(as_of, days))
    if "day" in attempts.columns:
        kept = kept.filter(F.col("day") >= F.date_from_unix_date(F.lit((as_of - days * DAY) // DAY)))
    if target is not None:
        kept = kept.filter(F.col("target") == F.lit(target))
    return kept


def top_logins(attempts: DataFrame, k: int = 20) -> DataFrame:
    counts = attempts.groupBy(fold("user").alias("user")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", ["user"], k)


def top_passwords(attempts: DataFrame, k: int = 20) -> DataFrame:
    counts = attempts.groupBy(fold("password").alias("password")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", ["password"], k)


def top_credentials(attempts: DataFrame, k: int = 20) -> DataFrame:
    counts = attempts.groupBy(fold("user").alias("user"), fold("password").alias("password")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k(counts, "n", ["user", "password"], k)


def credential_counts(attempts: DataFrame) -> DataFrame:
    """Attempts reduced to folded ``(user, password)`` pairs with their count ``n``."""
    return attempts.groupBy(fold("user").alias("user"), fold("password").alias("password")).agg(F.count(F.lit(1)).alias("n"))


def top_of_counts(pairs: DataFrame, keys: list[str], k: int = 20) -> DataFrame:
    """The most tried users, passwords or pairs (``keys``) from :func:`credential_counts`."""
    return top_k(pairs.groupBy(*keys).agg(F.sum("n").alias("n")), "n", keys, k)


def general_stats(attempts: DataFrame, attackers: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: attempts, attackers, sessions, same_pass, root, users, passwords, pairs.

    The three distinct counts run over pairs of user and password, not over attempts.
    Key attempts (NULL password) count as attempts but not as passwords or pairs.
    """
    return general_stats_of_counts(credential_counts(attempts), attackers, sessions)


def general_stats_of_counts(pairs: DataFrame, attackers: DataFrame, sessions: DataFrame) -> DataFrame:
    """:func:`general_stats` from :func:`credential_counts`."""
    zero = F.lit(0).cast("long")
    from_attempts = pairs.agg(
        F.sum("n").alias("attempts"),
        F.sum(F.when(F.col("user") == F.col("password"), F.col("n"))).alias("same_pass"),
        F.sum(F.when(F.col("user") == "root", F.col("n"))).alias("root"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("password").alias("passwords"),
        F.count("password").alias("pairs"),
    ).select(
        F.coalesce("attempts", zero).alias("attempts"), zero.alias("attackers"), zero.alias("sessions"),
        F.coalesce("same_pass", zero).alias("same_pass"), F.coalesce("root", zero).alias("root"),
        "users", "passwords", "pairs",
    )
    n_attackers = attackers.agg(F.count(F.lit(1)).alias("attackers"))
    n_sessions = sessions.agg(F.count(F.lit(1)).alias("sessions"))
    filler = {c: zero for c in from_attempts.columns}
    rows = from_attempts.unionByName(
        n_attackers.select(*[(F.col("attackers") if c == "attackers" else filler[c]).alias(c) for c in from_attempts.columns])
    ).unionByName(
        n_sessions.select(*[(F.col("sessions") if c == "sessions" else filler[c]).alias(c) for c in from_attempts.columns])
    )
    return rows.agg(*[F.sum(c).cast("long").alias(c) for c in from_attempts.columns])


def _attacker_counts_by_loc(attackers: DataFrame) -> DataFrame:
    return attackers.groupBy("loc_id").agg(F.sum("n_attempts").alias("n"))


def _session_counts_by_loc(sessions: DataFrame, attackers: DataFrame, targets: DataFrame) -> DataFrame:
    """Per (target, loc_id): sum of session counters of the selected sensors."""
    per_attacker = scope_targets(sessions, targets).groupBy("target", "attacker_id").agg(
        F.sum("n_attempts").alias("n")
    )
    located = per_attacker.join(attackers.select(F.col("id").alias("attacker_id"), "loc_id"), "attacker_id")
    return located.groupBy("target", "loc_id").agg(F.sum("n").alias("n"))


def _with_places(counts: DataFrame, locations: DataFrame, countries: DataFrame | None) -> DataFrame:
    places = locations.select("loc_id", F.col("country").alias("code"), "latitude", "longitude", "city")
    joined = counts.join(places, "loc_id")
    if countries is not None:
        joined = joined.join(countries.select("code", F.col("country")), "code")
    return joined


def top_countries(attackers: DataFrame, locations: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    placed = _with_places(_attacker_counts_by_loc(attackers), locations, countries)
    by_code = placed.groupBy("code", "country").agg(F.sum("n").alias("n"))
    return top_k(by_code, "n", ["code"], k).select("country", "n")


def top_countries_by_target(sessions: DataFrame, attackers: DataFrame, locations: DataFrame, countries: DataFrame, as_of: int, scope: str = "recent", k: int = 10) -> DataFrame:
    targets = selected_targets(sessions, as_of, scope)
    placed = _with_places(_session_counts_by_loc(sessions, attackers, targets), locations, countries)
    by_code = placed.groupBy("target", "code", "country").agg(F.sum("n").alias("n"))
    return top_k_by(by_code, ["target"], "n", ["code"], k).select("target", "country", "n")


def breakin_countries(attempts: DataFrame, attackers: DataFrame, locations: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Countries by distinct attackers with a successful login from a non-libssh client."""
    winners = attempts.filter(
        (F.col("success") == F.lit(True)) & F.col("client").isNotNull() & ~F.lower(F.col("client")).contains("libssh")
    ).select(F.col("attacker_id").alias("id")).distinct()
    placed = attackers.join(winners, "id", "left_semi").select("id", "loc_id")
    by_loc = placed.groupBy("loc_id").agg(F.count(F.lit(1)).alias("n"))
    by_code = _with_places(by_loc, locations, countries).groupBy("code", "country").agg(F.sum("n").alias("n"))
    return top_k(by_code, "n", ["code"], k).select("country", "n")


def recent_activity(attempts: DataFrame, as_of: int, days: int = RECENT_DAYS) -> DataFrame:
    """Recent attempts per sensor, weekday and hour: all that the histograms need, a few hundred rows for each sensor."""
    return recent_attempts(attempts, as_of, days).groupBy("target", utc_weekday("date").alias("weekday"), utc_hour("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))


def _histogram(counted: DataFrame, keys: list[str], bucket: str, size: int) -> DataFrame:
    """Counts summed per bucket, with zeros for the buckets that a key lacks, and their heights.

    ``counted`` has one row or more for each key and bucket with attempts.
    """
    counts = counted.groupBy(*keys, bucket).agg(F.sum("n").alias("n"))
    zeros = counts.groupBy(*keys, F.lit(size - 1).alias("_last")).agg(F.lit(0).cast("long").alias("n")).select(
        *keys, F.explode(F.sequence(F.lit(0), "_last")).alias(bucket), "n")
    filled = counts.unionByName(zeros).groupBy(*keys, bucket).agg(F.sum("n").alias("n"))
    return filled.withColumn("pct", scale_to_max("n", keys))


def _weekday_label() -> F.Column:
    return F.element_at(F.array(*map(F.lit, WEEKDAY_LABELS)), F.col("weekday") + 1).alias("label")


def weekdays(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Weekday histogram of :func:`recent_activity`, one for each combination of ``keys``."""
    return _histogram(activity, keys, "weekday", 7).select(*keys, "weekday", _weekday_label(), "n", "pct")


def hours(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Hour histogram of :func:`recent_activity`, one for each combination of ``keys``."""
    return _histogram(activity, keys, "hour", 24).select(*keys, "hour", "n", "pct")


def weekday_histogram(attempts: DataFrame, as_of: int, days: int = RECENT_DAYS) -> DataFrame:
    return weekdays(recent_activity(attempts, as_of, days), [])


def weekday_histogram_by_target(attempts: DataFrame, sessions: DataFrame, as_of: int, days: int = RECENT_DAYS, scope: str = "alive") -> DataFrame:
    return weekdays(scope_targets(recent_activity(attempts, as_of, days), selected_targets(sessions, as_of, scope)), ["target"])


def local_week_heatmap(attempts: DataFrame, as_of: int, zone: str, days: int = RECENT_DAYS) -> DataFrame:
    """Attempts per weekday and hour on the clocks of a time zone, 168 zero-filled cells.

    Every date is converted with the offset in force at its moment, so the hour that clocks
    repeat in autumn counts into one cell, and the one that they skip in spring has less.
    """
    local = F.from_utc_timestamp("date", zone)
    counts = recent_attempts(attempts, as_of, days).groupBy((utc_weekday(local) * 24 + utc_hour(local)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    cells = _histogram(counts, [], "cell", 7 * 24).withColumns({"weekday": F.floor(F.col("cell") / 24).cast("int"), "hour": F.col("cell") % 24})
    return cells.select("weekday", _weekday_label(), "hour", "n", "pct")


def hour_histogram(attempts: DataFrame, as_of: int, days: int = RECENT_DAYS) -> DataFrame:
    return hours(recent_activity(attempts, as_of, days), [])


def hour_histogram_by_target(attempts: DataFrame, sessions: DataFrame, as_of: int, days: int = RECENT_DAYS, scope: str = "alive") -> DataFrame:
    return hours(scope_targets(recent_activity(attempts, as_of, days), selected_targets(sessions, as_of, scope)), ["target"])


def attacker_activity_by_hour_target(attempts: DataFrame) -> DataFrame:
    """``(target, hour, attempts, attackers)``: every sensor's daily rhythm over all dated attempts, zero-filled.

    Attempts are first reduced to one row per sensor, hour and attacker.
    """
    dated = attempts.filter(F.col("date").isNotNull())
    per_attacker = dated.groupBy("target", utc_hour("date").alias("hour"), "attacker_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_attacker.groupBy("target", "hour").agg(F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("attackers"))
    hours = counts.select("target").distinct().select("target", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.join(counts, ["target", "hour"], "left").na.fill(0, ["attempts", "attackers"])


def country_intensity(attackers: DataFrame, locations: DataFrame) -> DataFrame:
    """``(n, code, pct)`` for every country code, unknown codes included, most active first."""
    by_code = _with_places(_attacker_counts_by_loc(attackers), locations, None).groupBy("code").agg(F.sum("n").alias("n"))
    return by_code.select("n", "code", scale_to_max("n").alias("pct")).orderBy(F.col("n").desc_nulls_last(), F.col("code"))


def country_intensity_by_target(sessions: DataFrame, attackers: DataFrame, locations: DataFrame, as_of: int, scope: str = "alive") -> DataFrame:
    targets = selected_targets(sessions, as_of, scope)
    placed = _with_places(_session_counts_by_loc(sessions, attackers, targets), locations, None)
    by_code = placed.groupBy("target", "code").agg(F.sum("n").alias("n"))
    return by_code.select("target", "n", "code", scale_to_max("n", ["target"]).alias("pct"))


def map_regions(attackers: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    placed = _with_places(_attacker_counts_by_loc(attackers), locations, countries)
    return placed.groupBy("code", "country").agg(F.sum("n").alias("n")).select("code", "n", "country")


def map_regions_by_target(sessions: DataFrame, attackers: DataFrame, locations: DataFrame, countries: DataFrame, as_of: int, scope: str = "alive") -> DataFrame:
    targets = selected_targets(sessions, as_of, scope)
    placed = _with_places(_session_counts_by_loc(sessions, attackers, targets), locations, countries)
    return placed.groupBy("target", "code", "country").agg(F.sum("n").alias("n")).select("target", "code", "n", "country")


def map_markers(attackers: DataFrame, locations: DataFrame, k: int = 250) -> DataFrame:
    """Markers grouped by location id (two ids with equal coordinates are two markers)."""
    placed = _with_places(_attacker_counts_by_loc(attackers), locations, None)
    return top_k(placed, "n", ["loc_id"], k).select("loc_id", "latitude", "longitude", "n", "city")


def map_markers_by_target(sessions: DataFrame, attackers: DataFrame, locations: DataFrame, as_of: int, scope: str = "alive", k: int = 250) -> DataFrame:
    targets = selected_targets(sessions, as_of, scope)
    placed = _with_places(_session_counts_by_loc(sessions, attackers, targets), locations, None)
    return top_k_by(placed, ["target"], "n", ["loc_id"], k).select("target", "loc_id", "latitude", "longitude", "n", "city")

