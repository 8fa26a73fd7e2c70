"""Batches merged into stored tables, with hand-built rows and expected values."""

import datetime as dt

from tests.compare import spark_rows
from tests.rows import feed, rules
from trapline import schemas
from trapline.operators import clean
from trapline.plans import ingest

DAY, GAP = 86400, 3600


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def stored_tables(spark, attempts, sessions):
    return {
        "attempts": spark.createDataFrame([(i, 7, s, "u", "p", "t", ts(at), "c", False) for i, s, at in attempts], schemas.ATTEMPTS),
        "sessions": spark.createDataFrame([(i, 7, ts(a), ts(b), "t", n) for i, a, b, n in sessions], schemas.SESSIONS),
        "attackers": spark.createDataFrame([(7, "0.0.0.7", ts(0), ts(9), "", "", 1, len(attempts))], schemas.ATTACKERS),
        "pubkeys": spark.createDataFrame([], schemas.PUBKEYS),
    }


def test_sessions_with_wrong_bounds_lose_no_attempt_when_they_merge(spark, tmp_path):
    # Session 2 has an attempt two days after its stored end.
    prior = stored_tables(spark, [(1, 1, 10), (2, 2, 10 + 2 * GAP), (3, 2, 2 * DAY + 10)], [(1, 10, 10, 1), (2, 10 + 2 * GAP, 10 + 2 * GAP, 2)])
    blocks, ptr = spark.createDataFrame([], schemas.BLOCKS), spark.createDataFrame([], schemas.PTR)
    days = None
    for batch, (event, time) in enumerate([(100, 9 * DAY), (101, 10 + GAP)]):
        records = feed(spark, [{"event_id": event, "ip": "0.0.0.7", "sensor": "t", "time": time}])
        folder = ingest.merge_feed(spark, records, rules(spark, []), blocks, ptr, prior, str(tmp_path), str(batch), stored_days=days)
        prior, days = ingest.read_snapshot(spark, folder), ingest.attempt_days(spark, folder)
        known = prior["sessions"].select(prior["sessions"]["id"].alias("session_id"))
        assert prior["attempts"].join(known, "session_id", "left_anti").count() == 0
    assert spark_rows(prior["attempts"].select("id", "session_id")) == [(1, 1), (2, 1), (3, 1), (100, 100), (101, 1)]
    assert spark_rows(prior["stray_days"]) == [(1, "1970-01-03")]


def test_batches_write_only_new_keys_until_their_folders_are_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MOST_PARTS", 2)
    prior = stored_tables(spark, [(1, 1, 10)], [(1, 10, 10, 1)])
    blocks, ptr = spark.createDataFrame([], schemas.BLOCKS), spark.createDataFrame([], schemas.PTR)
    days = parts = None
    written, known = [], []
    # The key data is made up for the test.
    for batch, keys in enumerate([["a", "b"], ["b", "c"], ["c", "d"]]):
        records = feed(spark, [
            {"event_id": 100 + 10 * batch + i, "ip": "0.0.0.7", "sensor": "t", "time": 9 * DAY, "msg_type": clean.PUBKEY, "password": None,
             "key_type": "ssh-rsa", "key_data": key, "key_bits": 2048, "fingerprint": key} for i, key in enumerate(keys)])
        folder = ingest.merge_feed(
            spark, records, rules(spark, []), blocks, ptr, prior, str(tmp_path), str(batch), stored_days=days, stored_parts=parts)
        prior, days, parts = ingest.read_snapshot(spark, folder), ingest.attempt_days(spark, folder), ingest.key_parts(spark, folder)
        written.append((spark.read.parquet(f"{folder}/pubkeys").count(), spark.read.parquet(f"{folder}/key_links").count()))
        known.append([r[0] for r in spark_rows(prior["pubkeys"].select("id"))])
    assert known == [[100, 101], [100, 101, 111], [100, 101, 111, 121]]
    assert written == [(2, 2), (1, 2), (4, 6)]
    assert spark_rows(prior["key_links"]) == [(100, 100), (101, 101), (110, 101), (111, 111), (120, 111), (121, 121)]


def test_counters_read_the_feed_once(spark, small):
    counts = ingest.add_attempt_counts(spark, small)
    assert counts.count()
    assert not [path for path in counts.inputFiles() if "auth_events" in path]


def _staged(spark, folder):
    return spark_rows(spark.read.parquet(f"{folder}/records").select("event_id", "session_id"))


def test_merged_records_are_written_with_their_session(spark, tmp_path):
    prior = stored_tables(spark, [(1, 1, 10)], [(1, 10, 10, 1)])
    blocks, ptr = spark.createDataFrame([], schemas.BLOCKS), spark.createDataFrame([], schemas.PTR)
    times = [(100, 10 + GAP), (100, 10 + GAP), (101, 11 + 2 * GAP), (102, None)]
    records = feed(spark, [{"event_id": i, "ip": "0.0.0.7", "sensor": "t", "time": time} for i, time in times])
    folder = ingest.merge_feed(spark, records, rules(spark, []), blocks, ptr, prior, str(tmp_path), "0")
    assert _staged(spark, folder) == [(100, 1), (101, 101), (102, None)]
    assert spark_rows(spark.read.parquet(f"{folder}/quarantine").select("event_id", "reject_reason")) == [(102, "missing_field")]


def test_first_records_are_written_with_their_session(spark, tmp_path):
    blocks, ptr = spark.createDataFrame([], schemas.BLOCKS), spark.createDataFrame([], schemas.PTR)
    records = feed(spark, [{"event_id": i, "time": time} for i, time in [(1, GAP), (2, 0), (2, 0), (3, 2 * GAP + 1), (4, None)]])
    folder = ingest.ingest_feed(spark, records, rules(spark, []), blocks, ptr, str(tmp_path))
    assert _staged(spark, folder) == [(1, 2), (2, 2), (3, 3), (4, None)]
