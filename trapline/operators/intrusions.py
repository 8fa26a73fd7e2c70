"""What attackers try and where they get in: break-ins, replayed credential lists, new credentials.

Users and passwords are compared exactly here: case, spaces and accents tell one
tool or one leaked list from another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.operators.clean import PASSWORD
from trapline.operators.scan import running_position
from trapline.operators.sessions import SESSION_KEYS

CREDENTIALS = ["user", "password"]


def is_breakin() -> Column:
    """A successful login by a client other than the libssh scanners."""
    return F.coalesce(F.col("success") & ~F.lower("client").contains("libssh"), F.lit(False))


def breakin_incidents(attempts: DataFrame) -> DataFrame:
    """Each attacker and sensor with a break-in: the first one, and the attempts before and after it.

    The first break-in is found by an aggregate and then counted against the attempts of its
    pair, so a busy pair is never sorted. ``tries`` counts the attempts up to the first
    break-in, by date and id; ``seconds`` is its distance from the pair's first attempt.
    """
    moment = F.struct("date", "id")
    first = attempts.filter(is_breakin()).groupBy(*SESSION_KEYS).agg(
        F.min_by(F.struct("date", "id", "user", "password", "client"), moment).alias("_first"), F.count(F.lit(1)).alias("breakins"))
    until = moment <= F.struct(F.col("_first.date").alias("date"), F.col("_first.id").alias("id"))
    counted = attempts.select(*SESSION_KEYS, "date", "id").join(first.select(*SESSION_KEYS, "_first"), SESSION_KEYS).groupBy(*SESSION_KEYS).agg(
        F.count_if(until).alias("tries"), F.count_if(~until).alias("later"), F.min("date").alias("_start"))
    return first.join(counted, SESSION_KEYS).select(
        *SESSION_KEYS, "_first.date", "_first.user", "_first.password", "_first.client", "tries",
        (F.unix_seconds("_first.date") - F.unix_seconds("_start")).alias("seconds"), "breakins", "later")


def shared_attack_scripts(sessionized: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Lists of credentials that sessions of several attackers went through in the same order.

    ``sessionized`` holds accepted attempts with ``session_id``; only password attempts
    count, and sessions with a single one have no script. Each session is first reduced to a
    digest of its attempts and their places, whatever their number; lists are put
    together for one session of each shared script only.
    """
    tries = sessionized.filter(F.col("msg_type") == PASSWORD).withColumn("_chunk", F.floor(F.col("time") / chunk_seconds))
    placed = running_position(tries, ["session_id"], "_chunk", ["time", "event_id"], "_place")
    # Two 64-bit digests that don't depend on the order of aggregation, since the place is part of what they mix.
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "_place", *CREDENTIALS)).alias(f"_digest{seed}") for seed in (1, 2)]
    script = ["_n", "_digest1", "_digest2"]
    sessions = placed.groupBy("session_id", *SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), *digests, F.min("date").alias("first_seen"), F.max("date").alias("last_seen")).filter("_n > 1")
    shared = sessions.groupBy(*script).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("attacker_id").alias("attackers"), F.count_distinct("target").alias("targets"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.min("session_id").alias("session_id"),
    ).filter("attackers > 1")
    listed = tries.select("session_id", "time", "event_id", *CREDENTIALS).join(shared.drop(*script), "session_id").groupBy(
        "session_id", "sessions", "attackers", "targets", "first_seen", "last_seen").agg(
        F.sort_array(F.collect_list(F.struct("time", "event_id", *CREDENTIALS))).alias("_steps"))
    return listed.select(
        F.col("_steps.user").alias("users"), F.col("_steps.password").alias("passwords"),
        "sessions", "attackers", "targets", "first_seen", "last_seen")


def emerging_credentials(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs of user and password in a feed that no stored attempt has.

    Both sides are reduced to distinct pairs before they meet. Stored key attempts have no
    password and match nothing.
    """
    tried = accepted.filter(F.col("msg_type") == PASSWORD).groupBy(*CREDENTIALS, "attacker_id", "target").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    pairs = tried.groupBy(*CREDENTIALS).agg(
        F.sum("n").alias("attempts"), F.count_distinct("attacker_id").alias("attackers"), F.count_distinct("target").alias("targets"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    known = stored.filter(F.col("password").isNotNull()).select(*CREDENTIALS).distinct()
    return pairs.join(known, CREDENTIALS, "left_anti")
