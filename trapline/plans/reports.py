"""Report jobs over the stored tables of a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.operators import reports as r
from trapline.plans.settings import ALIVE_DAYS, HEATMAP_ZONE, RECENT_DAYS, REPORT_AS_OF, TOP_COUNTRIES, TOP_CREDENTIALS, TOP_MARKERS
from trapline.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def target_status(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.target_status(_t(spark, root, "stored_sessions"), as_of, RECENT_DAYS, ALIVE_DAYS)


def recent_attempts(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.recent_attempts(_t(spark, root, "stored_attempts"), as_of, RECENT_DAYS)


def top_logins(spark: SparkSession, root: str) -> DataFrame:
    return r.top_logins(_t(spark, root, "stored_attempts"), TOP_CREDENTIALS)


def top_passwords(spark: SparkSession, root: str) -> DataFrame:
    return r.top_passwords(_t(spark, root, "stored_attempts"), TOP_CREDENTIALS)


def top_credentials(spark: SparkSession, root: str) -> DataFrame:
    return r.top_credentials(_t(spark, root, "stored_attempts"), TOP_CREDENTIALS)


def general_stats(spark: SparkSession, root: str) -> DataFrame:
    return r.general_stats(_t(spark, root, "stored_attempts"), _t(spark, root, "stored_attackers"), _t(spark, root, "stored_sessions"))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return r.top_countries(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"), _t(spark, root, "country_names"), TOP_COUNTRIES)


def top_countries_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.top_countries_by_target(
        _t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"),
        _t(spark, root, "country_names"), as_of, "recent", TOP_COUNTRIES,
    )


def breakin_countries(spark: SparkSession, root: str) -> DataFrame:
    return r.breakin_countries(
        _t(spark, root, "stored_attempts"), _t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"),
        _t(spark, root, "country_names"), TOP_COUNTRIES,
    )


def weekday_histogram(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.weekday_histogram(_t(spark, root, "stored_attempts"), as_of, RECENT_DAYS)


def weekday_histogram_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.weekday_histogram_by_target(_t(spark, root, "stored_attempts"), _t(spark, root, "stored_sessions"), as_of, RECENT_DAYS, "alive")


def hour_histogram(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.hour_histogram(_t(spark, root, "stored_attempts"), as_of, RECENT_DAYS)


def hour_histogram_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.hour_histogram_by_target(_t(spark, root, "stored_attempts"), _t(spark, root, "stored_sessions"), as_of, RECENT_DAYS, "alive")


def country_intensity(spark: SparkSession, root: str) -> DataFrame:
    return r.country_intensity(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"))


def country_intensity_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.country_intensity_by_target(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"), as_of, "alive")


def map_regions(spark: SparkSession, root: str) -> DataFrame:
    return r.map_regions(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"), _t(spark, root, "country_names"))


def map_regions_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.map_regions_by_target(
        _t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"),
        _t(spark, root, "country_names"), as_of, "alive",
    )


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    return r.map_markers(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"), TOP_MARKERS)


def map_markers_by_target(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return r.map_markers_by_target(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"), _t(spark, root, "geo_locations"), as_of, "alive", TOP_MARKERS)


def attacker_activity_by_hour_target(spark: SparkSession, root: str) -> DataFrame:
    return r.attacker_activity_by_hour_target(_t(spark, root, "stored_attempts"))


def local_week_heatmap(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF, zone: str = HEATMAP_ZONE) -> DataFrame:
    return r.local_week_heatmap(_t(spark, root, "stored_attempts"), as_of, zone, RECENT_DAYS)
