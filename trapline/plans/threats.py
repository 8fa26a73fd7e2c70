"""Threat intelligence jobs: blocklists, break-ins, shared tools and new credentials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.operators import blocklist, intrusions
from trapline.plans import feed, ingest
from trapline.plans.settings import SESSION_GAP
from trapline.sources.tables import read_table


def _new_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempt rows of the feed, without sessions."""
    return ingest.attempt_rows(feed.accepted(spark, root, [*feed.ATTEMPT_FIELDS[1:], "date"]))


def firewall_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Network prefixes that cover every address of the stored attempts and of the feed, and no other."""
    stored = read_table(spark, root, "stored_attempts").select("attacker_id", "date")
    new = feed.accepted(spark, root, ["attacker_id", "date"]).select("attacker_id", "date")
    return blocklist.firewall_blocklist(stored.unionByName(new))


def breakin_incidents(spark: SparkSession, root: str) -> DataFrame:
    return intrusions.breakin_incidents(_new_attempts(spark, root))


def shared_attack_scripts(spark: SparkSession, root: str) -> DataFrame:
    return intrusions.shared_attack_scripts(feed.sessionized(spark, root, SESSION_GAP, feed.TRY_FIELDS).attempts)


def emerging_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of the feed that no stored attempt has tried."""
    accepted = feed.accepted(spark, root, ["msg_type", "user", "password", "attacker_id", "target", "date"])
    return intrusions.emerging_credentials(accepted, read_table(spark, root, "stored_attempts"))
