"""Blocklist, break-ins, scripts, new credentials, references and heatmap on hand-built rows."""

import datetime as dt
import random

from tests.compare import spark_rows
from trapline import schemas
from trapline.functions import epoch_to_ts
from trapline.operators import audit, blocklist, intrusions, reports


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def cover(addresses):
    """Smallest exact prefix cover, by merging full neighbours from single addresses upwards."""
    level, out = {(a, 0) for a in addresses}, set()
    while level:
        merged = {(a & ~(1 << k), k + 1) for a, k in level if a & (1 << k) and (a ^ (1 << k), k) in level}
        inside = {(a | side << (k - 1), k - 1) for a, k in merged for side in (0, 1)}
        out |= level - inside
        level = merged
    return sorted((a, a + (1 << k) - 1) for a, k in out)


def prefixes(spark, addresses):
    attempts = spark.createDataFrame([(a, ts(5)) for a in addresses], "attacker_id long, date timestamp")
    return blocklist.firewall_blocklist(attempts)


def test_blocklist_is_the_smallest_exact_cover(spark):
    rng, edge = random.Random(1), 1 << 16
    addresses = {rng.randrange(3000) for _ in range(2500)} | set(range(edge - 37, 3 * edge + 11)) | {(1 << 32) - 1, 5 * edge, 5 * edge - 1}
    got = prefixes(spark, addresses).collect()
    assert sorted((r["first_ip"], r["last_ip"]) for r in got) == cover(addresses)
    assert sum(r["attempts"] for r in got) == len(addresses)


def test_blocklist_counts_attempts_and_leaves_out_other_numbers(spark):
    rows = [(0, ts(1)), (1, ts(9)), (1, None), (2, None), (-1, ts(1)), (1 << 32, ts(1)), (None, ts(1))]
    got = blocklist.firewall_blocklist(spark.createDataFrame(rows, "attacker_id long, date timestamp"))
    assert spark_rows(got) == [("0.0.0.0/31", 0, 1, 3, ts(9)), ("0.0.0.2/32", 2, 2, 1, None)]
    assert prefixes(spark, []).count() == 0


def test_first_breakin_counts_tries_before_and_after(spark):
    rows = [
        (4, 7, None, "root", "a", "t", ts(10), "SSH-2.0-Go", False), (2, 7, None, "root", None, "t", ts(20), "OpenSSH", True),
        (3, 7, None, "root", "b", "t", ts(20), "OpenSSH", True), (1, 7, None, "root", "b", "t", ts(20), "SSH-2.0-LibSSH2", True),
        (5, 7, None, "x", "y", "t", ts(99), "OpenSSH", None), (6, 8, None, "x", "y", "t", ts(99), "libssh", True),
    ]
    got = intrusions.breakin_incidents(spark.createDataFrame(rows, schemas.ATTEMPTS))
    assert spark_rows(got) == [(7, "t", ts(20), "root", None, "OpenSSH", 3, 10, 2, 2)]


def test_scripts_are_shared_in_the_same_order_only(spark):
    day = 86400
    # Made-up credentials, in order, for each (session, attacker); a chunk ends between the second and third.
    lists = {(1, 10): ["ab", "cd", "ab"], (2, 11): ["ab", "cd", "ab"], (3, 12): ["cd", "ab", "ab"], (4, 12): ["ab", "cd"],
             (5, 10): ["cd", "ab", "ab"], (6, 10): ["ab", "cd"], (7, 13): ["ab"], (8, 14): ["ab"], (9, 15): ["Ab", "cd"]}
    rows = [(100 * s + i, s, a, "t", day - 2 + i, 2, c[0], c[1]) for (s, a), cs in lists.items() for i, c in enumerate(cs)]
    rows.append((999, 7, 13, "t", day, 3, "a", None))
    feed = spark.createDataFrame(rows, "event_id long, session_id long, attacker_id long, target string, time long, msg_type int, user string, password string")
    got = intrusions.shared_attack_scripts(feed.withColumn("date", epoch_to_ts("time"))).collect()
    assert sorted((r["users"], r["passwords"], r["sessions"], r["attackers"]) for r in got) == [
        (["a", "c"], ["b", "d"], 2, 2), (["a", "c", "a"], ["b", "d", "b"], 2, 2), (["c", "a", "a"], ["d", "b", "b"], 2, 2)]


def test_new_credentials_match_exactly(spark):
    tried = [(2, "root", "x", 1), (2, "Root", "x", 1), (2, "root ", "x", 1), (2, "root ", "x", 2), (3, "key", None, 1), (2, "", "", 1)]
    accepted = spark.createDataFrame([(*t, "t", ts(1)) for t in tried], "msg_type int, user string, password string, attacker_id long, target string, date timestamp")
    stored = spark.createDataFrame([("root", "x"), ("", None), ("Root", "X")], "user string, password string")
    got = intrusions.emerging_credentials(accepted, stored).select("user", "password", "attempts", "attackers")
    assert spark_rows(got) == [("", "", 1, 1), ("Root", "x", 1, 1), ("root ", "x", 2, 2)]


def test_broken_references_and_empty_parents(spark):
    attempts = spark.createDataFrame([(i, a, s, "u", "p", t, ts(1), "c", False) for i, a, s, t in [(1, 7, 1, "t"), (2, 7, 1, "T"), (3, 8, 2, "t"), (4, 7, 9, "t")]], schemas.ATTEMPTS)
    sessions = spark.createDataFrame([(1, 7, ts(1), ts(1), "t", 2), (2, 7, ts(1), ts(1), "t", 1), (3, 6, None, None, "t", 0), (4, 7, None, None, "t", None)], schemas.SESSIONS)
    attackers = spark.createDataFrame([(7, "0.0.0.7", ts(1), ts(1), "", "", 1, 3), (5, "0.0.0.5", None, ts(1), "", "", 2, 0)], schemas.ATTACKERS)
    blocks = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (1, 2, 1)], schemas.BLOCKS)
    locations = spark.createDataFrame([(1, "FR", "", "", "", 0.0, 0.0, None, None), (4, "XX", "", "", "", 0.0, 0.0, None, None)], schemas.LOCATIONS)
    got = audit.audit_references(attempts, sessions, attackers, blocks, locations, spark.createDataFrame([("FR", "France")], schemas.COUNTRIES))
    assert spark_rows(got) == [
        ("attacker_location", "2", 1), ("attempt_attacker", "8", 1), ("attempt_session", "9", 1), ("block_location", "3", 2),
        ("empty_attacker", "5", 1), ("empty_session", "4", 1), ("location_country", "XX", 1), ("session_attacker", "6", 1),
        ("session_mismatch", "1", 1), ("session_mismatch", "2", 1)]


def test_heatmap_follows_daylight_saving(spark):
    hour = 3600
    # 2025-11-02 05:30 and 06:30 UTC are both 01:30 on a Sunday in New York; 2026-01-05 05:00 UTC is midnight on a Monday.
    repeated, winter = 1762061400, 1767589200
    attempts = spark.createDataFrame([(ts(t), "t") for t in (repeated, repeated + hour, winter)], "date timestamp, target string")
    cells = reports.local_week_heatmap(attempts, winter + hour, "America/New_York").filter("n > 0")
    assert spark_rows(cells) == [(0, "Mon", 0, 1, 50), (6, "Sun", 1, 2, 100)]
    in_utc = reports.local_week_heatmap(attempts, winter + hour, "UTC").groupBy("hour").sum("n")
    assert spark_rows(in_utc) == spark_rows(reports.hour_histogram(attempts, winter + hour).select("hour", "n"))
    assert reports.local_week_heatmap(attempts.limit(0), winter, "UTC").count() == 0


def test_scripts_number_the_attempts_once(spark):
    tries = spark.createDataFrame([], "event_id long, attacker_id long, target string, time long, date timestamp, msg_type int, user string, password string, session_id long")
    plan = intrusions.shared_attack_scripts(tries)._jdf.queryExecution().analyzed().toString()
    assert len([line for line in plan.splitlines() if "Window [row_number()" in line]) == 1
