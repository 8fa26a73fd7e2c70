"""Audit and repair jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from trapline.operators import audit as a
from trapline.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def audit_missing_attackers(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_missing_attackers(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"))


def repair_missing_attackers(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_missing_attackers(
        _t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"), _t(spark, root, "stored_attempts"),
        _t(spark, root, "geo_blocks"), _t(spark, root, "ptr_records"),
    )


def audit_attacker_counts(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_counts(_t(spark, root, "stored_attackers"), _t(spark, root, "stored_attempts"), "attacker")


def repair_attacker_counts(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_counts(_t(spark, root, "stored_attackers"), _t(spark, root, "stored_attempts"), "attacker")


def audit_session_counts(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_counts(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attempts"), "session")


def repair_session_counts(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_counts(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attempts"), "session")


def audit_attacker_dates(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_dates(_t(spark, root, "stored_attackers"), _t(spark, root, "stored_attempts"), "attacker")


def repair_attacker_dates(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_dates(_t(spark, root, "stored_attackers"), _t(spark, root, "stored_attempts"), "attacker")


def audit_session_dates(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_dates(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attempts"), "session")


def repair_session_dates(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_dates(_t(spark, root, "stored_sessions"), _t(spark, root, "stored_attempts"), "session")


def audit_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_geolocation(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_blocks"))


def repair_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return a.repair_geolocation(_t(spark, root, "stored_attackers"), _t(spark, root, "geo_blocks"))


def scrub_audit(spark: SparkSession, root: str) -> DataFrame:
    return a.scrub_findings(
        _t(spark, root, "stored_attempts"), _t(spark, root, "stored_sessions"), _t(spark, root, "stored_attackers"),
        _t(spark, root, "geo_blocks"), level=2,
    )


def audit_references(spark: SparkSession, root: str) -> DataFrame:
    return a.audit_references(*[_t(spark, root, name) for name in (
        "stored_attempts", "stored_sessions", "stored_attackers", "geo_blocks", "geo_locations", "country_names")])
