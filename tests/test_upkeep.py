"""Repairs, merges, compaction and exported reports, with hand-built rows and expected values."""

import datetime as dt
import json

from trapline import schemas
from trapline.operators import audit, clean, rebuild, reports
from trapline.plans import publish, upkeep
from trapline.sources.tables import read_table
from tests.compare import spark_rows
from tests.rows import feed


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def attempt(i, attacker, session, at, target="t"):
    return (i, attacker, session, "u", "p", target, ts(at), "c", False)


def test_attackers_missing_from_the_table_are_found_once_and_rebuilt(spark):
    sessions = spark.createDataFrame([(1, 7, ts(1), ts(2), "t", 1), (2, 7, ts(5), ts(6), "t", 1), (3, 9, ts(1), ts(1), "t", 1)], schemas.SESSIONS)
    attackers = spark.createDataFrame([(9, "0.0.0.9", ts(1), ts(1), "", "", 1, 1)], schemas.ATTACKERS)
    assert [r["attacker_id"] for r in audit.audit_missing_attackers(sessions, attackers).collect()] == [7]
    attempts = spark.createDataFrame([attempt(1, 7, 1, 1), attempt(2, 7, 2, 6)], schemas.ATTEMPTS)
    blocks, ptr = spark.createDataFrame([], schemas.BLOCKS), spark.createDataFrame([], schemas.PTR)
    rows = audit.repair_missing_attackers(sessions, attackers, attempts, blocks, ptr).filter("id = 7").collect()
    assert [tuple(r) for r in rows] == [(7, "0.0.0.7", ts(1), ts(6), "", "", 1, 2)]


def test_date_audit_checks_parents_without_attempts_on_request(spark):
    rows = [(1, 7, ts(1), ts(2), "t", 1), (2, 7, ts(5), ts(6), "t", 0), (3, 7, None, None, "t", 0), (4, 7, ts(9), ts(9), "t", 1)]
    sessions = spark.createDataFrame(rows, schemas.SESSIONS)
    attempts = spark.createDataFrame([attempt(1, 7, 1, 1), attempt(2, 7, 4, 9)], schemas.ATTEMPTS)

    def found(**options):
        return [r["id"] for r in audit.audit_dates(sessions, attempts, "session", **options).orderBy("id").collect()]

    assert found() == [1]
    assert found(include_empty=True) == [1, 2]


def test_activity_by_hour_is_zero_filled_and_counts_attackers_once(spark):
    rows = [attempt(1, 7, 1, 0), attempt(2, 7, 1, 60), attempt(3, 8, 2, 10), attempt(4, 7, 3, 7200, "other")]
    found = reports.attacker_activity_by_hour_target(spark.createDataFrame(rows, schemas.ATTEMPTS)).collect()
    assert len(found) == 48
    assert {tuple(r) for r in found if r["attempts"]} == {("t", 0, 3, 2), ("other", 2, 1, 1)}


def test_union_of_feeds_keeps_every_record(spark, small):
    events, messages = read_table(spark, small, "auth_events"), read_table(spark, small, "sensor_messages")
    both = clean.union_feeds(events, messages)
    attempts = messages.filter("msg_type in (2, 3)").select("event_id")
    assert spark_rows(both.select("event_id")) == spark_rows(events.select("event_id").unionAll(attempts))


def test_report_documents_name_sensors_and_keep_nulls(spark, small):
    tables = {name: read_table(spark, small, name) for name in publish.REPORT_TABLES}
    docs = {(r["report"], r["target"]): json.loads(r["doc"]) for r in publish.report_documents(tables).collect()}
    status = docs["targets", None]
    assert status and all(isinstance(row["target"], str) for row in status)
    assert any(row["password"] is None for row in docs["passwords", None])
    everywhere = publish.report_documents(tables, all_targets=True)
    shown = {r["target"] for r in everywhere.filter("report = 'hours' and target is not null").collect()}
    assert shown > {t for report, t in docs if report == "hours" and t}


def test_scrubbed_attackers_equal_the_repairs_and_are_sorted(spark, small):
    got = publish.scrub_repair(spark, small)
    for file in got.inputFiles():
        ids = [r["id"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert ids == sorted(ids)
    sessions = read_table(spark, small, "stored_sessions")
    assert audit.audit_missing_attackers(sessions, got).count() <= audit.audit_missing_attackers(sessions, read_table(spark, small, "stored_attackers")).count()


def test_scheduled_upkeep_reports_every_sensor_and_repeats_itself(spark, small, tmp_path):
    first = publish.scheduled_upkeep(spark, small)
    sessions = read_table(spark, small, "stored_sessions")
    assert {r["target"] for r in first.filter("report = 'regions' and target is not null").collect()} <= {r["target"] for r in sessions.collect()}
    attempts = read_table(spark, small, "stored_attempts").count()
    totals = {r["report"]: r["total"] for r in first.filter("target is null").collect()}
    assert totals["general"] is None and 0 < totals["hours"] == totals["weekdays"] <= attempts
    # Its repaired tables in place of the stored ones: nothing is left to repair.
    folder = publish.write_repaired(spark, small, f"{tmp_path}/store")
    for name in ("stored_attempts", "geo_blocks", "geo_locations", "country_names", "ptr_records"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("attackers", "sessions"):
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{tmp_path}/stored_{name}.parquet")
    assert upkeep.scrub_audit(spark, str(tmp_path)).count() == 0
    assert spark_rows(publish.scheduled_upkeep(spark, str(tmp_path))) == spark_rows(first)


def test_rebuilt_tables_agree_with_each_other(spark):
    rows = [(5, 7, 99, ts(0)), (4, 7, 99, ts(3600)), (3, 7, 98, ts(7201)), (2, 7, 97, None), (1, 8, 97, ts(0))]
    attempts = spark.createDataFrame([(i, a, s, "u", "p", "t", at, "c", False) for i, a, s, at in rows], schemas.ATTEMPTS)
    relabelled = rebuild.relabel_attempts(attempts)
    assert spark_rows(relabelled.select("id", "session_id")) == [(1, 1), (2, 2), (3, 3), (4, 5), (5, 5)]
    stored = spark.createDataFrame([(7, "0.0.0.7", ts(9), None, "kept.example", "note", 4, 0), (6, "0.0.0.6", None, None, "", "", 1, 1)], schemas.ATTACKERS)
    blocks, ptr = spark.createDataFrame([(0, 9, 3)], schemas.BLOCKS), spark.createDataFrame([("0.0.0.8", "new.example"), ("0.0.0.7", "other.example")], schemas.PTR)
    attackers = rebuild.rebuild_attackers(attempts, stored, blocks, ptr).select("id", "first_seen", "last_seen", "dns", "notes", "loc_id", "n_attempts")
    assert spark_rows(attackers) == [(7, ts(0), ts(7201), "kept.example", "note", 3, 4), (8, ts(0), ts(0), "new.example", "", 3, 1)]
