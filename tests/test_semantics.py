"""Hand-built cases for the exact semantics of cleaning, sessions, geolocation and reports."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import feed, rules
from trapline import schemas
from trapline.functions import decode_text, fold, id_to_ip, ip_to_id
from trapline.operators import clean, geo, reports, sessions
from trapline.operators.common import scale_to_max
from trapline.plans import feed as feed_jobs


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def labels(df, col="session_id"):
    return {r["event_id"]: r[col] for r in df.collect()}


def accepted(spark, rows):
    return clean.accepted_attempts(feed(spark, rows), rules(spark, []))


def test_gap_of_exactly_the_interval_stays_in_the_session(spark):
    acc = accepted(spark, [{"time": 10000}, {"time": 13600}, {"time": 17201}])
    assert labels(sessions.sessionize_events(acc)) == {1: 1, 2: 1, 3: 3}


def test_same_second_on_two_sensors_gives_two_sessions(spark):
    acc = accepted(spark, [{"time": 5, "peer": "a"}, {"time": 5, "peer": "b"}])
    assert labels(sessions.sessionize_events(acc)) == {1: 1, 2: 2}


def test_event_time_and_arrival_order_sessions_differ_on_late_records(spark):
    acc = accepted(spark, [{"time": 20000}, {"time": 10000}, {"time": 20001}])
    assert labels(sessions.sessionize_events(acc)) == {1: 1, 2: 2, 3: 1}
    assert labels(sessions.sessionize_arrival(acc)) == {1: 1, 2: 1, 3: 3}


def test_a_record_near_the_epoch_opens_a_session(spark):
    acc = accepted(spark, [{"time": 5}])
    assert labels(sessions.sessionize_events(acc)) == {1: 1}


def test_records_differing_only_in_event_id_are_two_attempts(spark):
    acc = accepted(spark, [{"time": 7}, {"time": 7}])
    assert acc.count() == 2


def test_chunked_scan_equals_a_single_window(spark):
    import random

    rnd = random.Random(7)
    rows, t = [], 0
    for i in range(600):
        t += rnd.choice([1, 5, 100, 3599, 3600, 3601, 20000])
        rows.append({"time": t if rnd.random() > 0.1 else t - rnd.randint(0, 50000), "ip": f"1.2.3.{rnd.randint(1, 3)}"})
    acc = accepted(spark, rows)
    assert labels(sessions.sessionize_events(acc, chunk_seconds=3000)) == labels(sessions.sessionize_events(acc, chunk_seconds=10**9))
    assert labels(sessions.sessionize_arrival(acc, chunk_events=7)) == labels(sessions.sessionize_arrival(acc, chunk_events=10**9))


def test_blacklist_matches_exactly_on_the_certificate_name(spark):
    events = feed(spark, [
        {"user": "alice", "peer": "s1"}, {"user": "Alice", "peer": "s1"}, {"user": "bob", "peer": "s1"},
        {"user": "alice", "peer": "s2"}, {"user": "Alice", "peer": "s2"}, {"user": "bob", "peer": "s2"},
        {"user": None, "peer": "s1"},
    ])
    kept = clean.filter_blacklist(events, rules(spark, [("*", "alice"), ("s1", "bob"), ("s1", "bob")]))
    assert sorted((r["user"] or "", r["peer"]) for r in kept.collect()) == [("", "s1"), ("Alice", "s1"), ("Alice", "s2"), ("bob", "s2")]


def test_narrowest_block_wins_and_unmatched_addresses_get_the_default(spark):
    blocks = spark.createDataFrame([(100, 200, 2), (150, 160, 3), (65530, 65540, 4)], schemas.BLOCKS)
    ids = spark.createDataFrame([(i,) for i in (99, 100, 155, 200, 201, 65536)], "attacker_id long")
    got = {r["attacker_id"]: r["loc_id"] for r in geo.geolocate(ids, blocks).collect()}
    assert got == {99: 1, 100: 2, 155: 3, 200: 2, 201: 1, 65536: 4}


def test_range_lookup_plans_an_equi_join_not_a_nested_loop(spark):
    blocks = spark.createDataFrame([(100, 200, 2)], schemas.BLOCKS)
    ids = spark.createDataFrame([(150,)], "attacker_id long")
    plan = geo.geolocate(ids, blocks)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_only_canonical_dotted_quads_are_addresses(spark):
    values = ["0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2", "::1", "01.2.3.4", " 1.2.3.4", "1.2.3.4\n", "1.2.3.-4", ""]
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r[0] for r in df.select(ip_to_id("ip")).collect()]
    assert got == [0, 4294967295] + [None] * 8
    back = spark.createDataFrame([(16829482,)], "id long").select(id_to_ip("id")).first()[0]
    assert back == "1.0.204.42"


def test_validation_reasons_come_in_order(spark):
    events = feed(spark, [
        {"msg_type": None}, {"msg_type": 42}, {"ip": None}, {"msg_type": 2, "password": None},
        {"msg_type": 3, "password": None, "key_type": "ssh-rsa", "key_data": None, "key_bits": 2048},
        {"ip": "1.2.3"}, {"user": "svc"}, {"user": ""},
    ])
    got = clean.validate_events(events, rules(spark, [("*", "svc")])).orderBy("event_id").collect()
    assert [r["reject_reason"] for r in got] == [
        "malformed", "unknown_type", "missing_field", "missing_field", "missing_field", "bad_ip", "blacklisted", None,
    ]


def test_bytes_decode_as_utf8_else_latin1(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in ("C3A9", "FE", "C3A9FE")], "b binary")
    assert [r[0] for r in df.select(decode_text("b")).collect()] == ["é", "þ", "Ã©þ"]


def test_fold_merges_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([(v,) for v in ("root", "ROOT", "röot", "root ", " root", "Évry", "ザ", None)], "u string")
    got = [r[0] for r in df.select(fold("u")).collect()]
    assert got == ["root", "root", "root", "root", " root", "evry", "サ", None]


def test_general_stats_skip_null_passwords_in_distinct_counts(spark):
    attempts = spark.createDataFrame(
        [(1, 1, 1, "a", "a", "s", None, "c", False), (2, 1, 1, "a", "b", "s", None, "c", False), (3, 1, 1, "a", None, "s", None, "c", False)],
        schemas.ATTEMPTS,
    )
    empty_atk = spark.createDataFrame([], schemas.ATTACKERS)
    empty_ses = spark.createDataFrame([], schemas.SESSIONS)
    row = reports.general_stats(attempts, empty_atk, empty_ses).first().asDict()
    assert row == dict(attempts=3, attackers=0, sessions=0, same_pass=1, root=0, users=1, passwords=2, pairs=2)


def test_general_stats_of_empty_tables_are_zeros(spark):
    row = reports.general_stats(
        spark.createDataFrame([], schemas.ATTEMPTS), spark.createDataFrame([], schemas.ATTACKERS), spark.createDataFrame([], schemas.SESSIONS)
    ).first()
    assert list(row) == [0] * 8


def test_bar_heights_round_half_to_even(spark):
    df = spark.createDataFrame([(1,), (3,), (8,)], "n long")
    assert [r[0] for r in df.select(scale_to_max("n")).orderBy("pct" if False else F.lit(1)).collect()] == [12, 38, 100]


def test_a_session_ending_exactly_at_the_alive_cutoff_is_recent_not_alive(spark):
    as_of = 1_000_000
    s = spark.createDataFrame([(1, 1, ts(as_of - 3 * 86400), ts(as_of - 2 * 86400), "s", 1)], schemas.SESSIONS)
    row = reports.target_status(s, as_of, 200, 2).first()
    assert (row["recent"], row["alive"]) == (1, 0)


def test_latest_session_prefers_a_known_end_then_the_greatest_id(spark):
    s = spark.createDataFrame(
        [(1, 9, ts(100), ts(200), "s", 1), (2, 9, ts(100), ts(200), "s", 1), (3, 9, ts(100), None, "s", 1)], schemas.SESSIONS
    )
    assert sessions.latest_session(s).first()["id"] == 2


def test_sensor_name_applies_from_its_message_on(spark):
    msgs = spark.createDataFrame(
        [(1, 1, 2, "cn", None), (2, 1, 1, "cn", "s1"), (3, 1, 2, "cn", None), (4, 2, 3, None, None)],
        "event_id long, conn_id long, msg_type int, peer string, name string",
    )
    got = {r["event_id"]: r["sensor"] for r in clean.resolve_sensor(msgs, chunk_events=2).collect()}
    assert got == {1: "cn", 3: "s1", 4: "unknown"}


def test_copies_are_compared_only_after_records_are_dealt_out(spark):
    records = clean.dedupe_records(feed(spark, [{"event_id": 1}, {"event_id": 1}, {"event_id": 2}]))
    assert records.count() == 2
    reading = records._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in reading


def test_attempts_within_the_gap_are_one_session_point(spark):
    start = 3601 * 300_000
    events = [{"event_id": i, "ip": "0.0.0.7", "time": start + t} for i, t in [(5, 10), (4, 10), (6, 3600), (7, 3601), (8, 10801), (9, 14402), (9, 14402)]]
    acc = clean.dedupe_records(clean.accepted_attempts(feed(spark, events), rules(spark, [])))
    points = sessions.label_points(sessions.session_points(acc.withColumn("_chunk", sessions.time_chunk("time"))))
    found = sorted((r["first"] - start, r["last"] - start, r["attempts"], r["session_id"]) for r in points.collect())
    assert found == [(10, 3600, 3, 4), (3601, 3601, 1, 4), (10801, 10801, 1, 8), (14402, 14402, 1, 9)]


def test_attempts_stay_spread_over_tasks_while_points_are_made(spark, small):
    """Merged into few partitions by their compressed size, they would outgrow a task's memory."""
    tasks = feed_jobs.accepted_by_chunk(spark, small).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
