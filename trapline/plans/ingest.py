"""Ingest jobs: the raw feed into stored tables, in one shot or merged into a prior snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline import schemas
from trapline.functions import epoch_to_ts, ip_to_id, utc_day
from trapline.operators import clean, entities, incremental, rebuild, sessions
from trapline.operators.common import deal_out
from trapline.plans.settings import SESSION_GAP
from trapline.plans.workspace import ensure_checkpoint_dir, fresh_folder
from trapline.sources import snapshots
from trapline.sources.tables import read_table


def keyed_records(feed: DataFrame, rules: DataFrame, gap: int) -> DataFrame:
    """Validated records, copies included, with the attacker, sensor and time chunk that decide their session."""
    validated = clean.validate_events(feed, rules, dedupe=False)
    accepted = F.col("reject_reason").isNull()
    return validated.select(
        "*", F.when(accepted, ip_to_id("ip")).alias("attacker_id"), clean.target_name(validated).alias("target"),
        # Rejected records have no session; their ids spread them over all tasks.
        F.when(accepted, sessions.time_chunk("time", gap)).otherwise(F.col("event_id")).alias("_chunk"),
    )


def accepted_points(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reject_reason").isNull()).select("event_id", *sessions.POINT_KEYS, "time")


def stage_records(spark: SparkSession, records: DataFrame, labels: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Validated records (one per event id) and the accepted ones, normalised and with their session.

    One shuffle serves to remove copies and to look up sessions. The records are
    written once and read back, so every table of the batch derives from them
    without another look at the feed.
    """
    single = deal_out(records, *sessions.POINT_KEYS).distinct()
    sessions_of = labels.select(*sessions.POINT_KEYS, "session_id").hint("shuffle_hash")
    snapshots.write_table(single.join(sessions_of, sessions.POINT_KEYS, "left").drop("_chunk"), f"{folder}/records")
    staged = spark.read.parquet(f"{folder}/records")
    accepted = staged.filter(F.col("reject_reason").isNull()).withColumn("date", epoch_to_ts("time"))
    return staged.drop("attacker_id", "target", "session_id"), accepted.drop("reject_reason")


def attempt_rows(acc: DataFrame) -> DataFrame:
    """Attempt rows of accepted records, before any session is assigned."""
    return entities.build_attempts(acc.withColumn("session_id", F.lit(None).cast("long")))


def key_rows(acc: DataFrame) -> DataFrame:
    return acc.filter(F.col("msg_type") == clean.PUBKEY).select(
        "event_id", "key_type", "key_bits", "key_data", entities.key_fingerprint().alias("fingerprint")
    )


def _with_day(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("day", utc_day("date"))


_SORT = {"attempts": ["id"], "sessions": ["id"], "attackers": ["id"], "pubkeys": ["id"]}


STRAY_DAYS = "session_id long, day string"

# Tables to which batches only add rows. A batch writes its new rows and lists the folders of earlier ones.
GROWING = {"pubkeys": schemas.PUBKEYS, "key_links": schemas.KEY_LINKS}
# With so many folders, the next batch writes the table whole again, so that readers open few files.
MOST_PARTS = 64


def stray_days(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(session_id, day)`` of attempts outside the days that their stored session spans.

    Ingest never writes such sessions, but tables taken over from elsewhere can have them.
    """
    bounds = sessions.select(F.col("id").alias("session_id"), utc_day("first_attempt").alias("_first"), utc_day("last_attempt").alias("_last"))
    days = attempts.groupBy("session_id", utc_day("date").alias("_day")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("_day").isNotNull())
    inside = F.coalesce(F.col("_day").between(F.col("_first"), F.col("_last")), F.lit(False))
    return days.join(bounds, "session_id").filter(~inside).select("session_id", F.col("_day").cast("string").alias("day"))


def changed_days(inserted: DataFrame, sessions: DataFrame, strays: DataFrame, remap: DataFrame) -> set[str]:
    """Days whose attempts a batch changes: those of new attempts, and those with attempts of sessions merged into others."""
    moved_ids = remap.select(F.col("old_id").alias("id"))
    moved = sessions.join(moved_ids, "id", "left_semi")
    span = F.sequence(utc_day("first_attempt"), utc_day("last_attempt")).cast("array<string>")
    days = inserted.select(utc_day("date").cast("string").alias("day")).unionByName(
        moved.select(F.explode(F.concat(span, F.array(F.lit(snapshots.NO_DAY)))).alias("day"))
    ).unionByName(strays.join(moved_ids.withColumnRenamed("id", "session_id"), "session_id", "left_semi").select("day"))
    return {row["day"] or snapshots.NO_DAY for row in days.distinct().collect()}


def ingest_feed(spark: SparkSession, feed: DataFrame, rules: DataFrame, blocks: DataFrame, ptr: DataFrame, store: str, batch_id: str = "0", gap: int = SESSION_GAP) -> str:
    """Ingest one feed with no prior tables and write the batch snapshot; returns its folder.

    The feed is read and validated once. Attempts are written next and read
    back: sessions and attackers are aggregates of the written attempts.
    """
    if snapshots.is_complete(spark, store, batch_id):
        return snapshots.batch_path(store, batch_id)
    folder = snapshots.batch_path(store, batch_id)
    records = keyed_records(feed, rules, gap)
    points = sessions.session_points(deal_out(accepted_points(records), *sessions.POINT_KEYS))
    validated, acc = stage_records(spark, records, sessions.label_points(points, gap), folder)
    days = snapshots.write_days(_with_day(entities.build_attempts(acc)), f"{folder}/attempts", ["id"], {})
    attempts = snapshots.read_days(spark, days, schemas.ATTEMPTS)
    keys = key_rows(acc)
    tables = {
        "attempt_days": snapshots.day_list(spark, days),
        "sessions": sessions.build_sessions(attempts.withColumnRenamed("id", "event_id")),
        "attackers": entities.build_attackers(attempts, blocks, ptr),
        "pubkeys": entities.build_pubkeys(keys).to(schemas.PUBKEYS),
        "key_links": entities.link_attempt_keys(keys).to(schemas.KEY_LINKS),
        "key_parts": part_list(spark, {name: [f"{folder}/{name}"] for name in GROWING}),
        "stray_days": spark.createDataFrame([], STRAY_DAYS),
        "quarantine": validated.filter(F.col("reject_reason").isNotNull()),
        "ingest_counts": clean.ingest_counts(validated),
    }
    return snapshots.write_batch(spark, store, batch_id, tables, sort_by=_SORT)


def merge_feed(
    spark: SparkSession,
    feed: DataFrame,
    rules: DataFrame,
    blocks: DataFrame,
    ptr: DataFrame,
    prior: dict[str, DataFrame],
    store: str,
    batch_id: str,
    gap: int = SESSION_GAP,
    stored_days: dict[str, str] | None = None,
    stored_parts: dict[str, list[str]] | None = None,
) -> str:
    """Merge one feed batch into prior tables and write the next snapshot; a complete batch is skipped.

    ``stored_days`` names the folder of every day of the prior attempts. Only the
    days that the batch changes are then read and written; the new snapshot points
    to the others where they are. Without it, all prior attempts are copied into
    the store, as the first batch over tables from elsewhere must. ``stored_parts``
    does the same for keys and key links: it names the folders that hold them, and
    the batch adds one with its new rows.

    Intermediate results used more than once are checkpointed to the
    session's checkpoint folder, which keeps lineage short and lets a lost
    executor recompute only from the last checkpoint.
    """
    if snapshots.is_complete(spark, store, batch_id):
        return snapshots.batch_path(store, batch_id)
    ensure_checkpoint_dir(spark)
    records = keyed_records(feed, rules, gap)
    seen = accepted_points(records).select(F.col("event_id").alias("id"), *sessions.SESSION_KEYS, epoch_to_ts("time").alias("date"))
    merged = incremental.merge_sessions(prior["sessions"], seen, gap, materialize=True)
    validated, acc = stage_records(spark, records, merged.labels, snapshots.batch_path(store, batch_id))
    inserted = entities.build_attempts(acc)
    attackers = incremental.merge_attackers(prior["attackers"], inserted, blocks, ptr).checkpoint()
    counts = incremental.add_attempt_counts(attackers, merged.sessions, inserted).checkpoint()
    kept, stored_attempts = {}, prior["attempts"].select(*schemas.ATTEMPT_COLUMNS)
    if stored_days is None:
        strays = stray_days(stored_attempts, prior["sessions"])
    else:
        strays = prior["stray_days"]
        changed = changed_days(inserted, prior["sessions"], strays, merged.remap)
        kept = {day: path for day, path in stored_days.items() if day not in changed}
        stored_attempts = snapshots.read_days(
            spark, {day: path for day, path in stored_days.items() if day in changed}, schemas.ATTEMPTS
        )
    attempts = incremental.remap_sessions(stored_attempts, merged.remap).unionByName(inserted)
    days = snapshots.write_days(_with_day(attempts), f"{snapshots.batch_path(store, batch_id)}/attempts", ["id"], kept)
    keys = key_rows(acc)
    prior_keys = prior["pubkeys"]
    fresh_keys = entities.build_pubkeys(keys).join(prior_keys.select("fingerprint"), "fingerprint", "left_anti")
    grown, parts = {"pubkeys": fresh_keys, "key_links": entities.link_attempt_keys(keys, prior_keys)}, {}
    for name, schema in GROWING.items():
        earlier = (stored_parts or {}).get(name, [])
        grown[name] = grown[name].to(schema)
        if name in prior and not 0 < len(earlier) < MOST_PARTS:
            grown[name], earlier = prior[name].to(schema).unionByName(grown[name]), []
        parts[name] = [*earlier, f"{snapshots.batch_path(store, batch_id)}/{name}"]
    tables = {
        "attempt_days": snapshots.day_list(spark, days),
        "sessions": incremental.apply_counts(merged.sessions, counts, "session"),
        "attackers": incremental.apply_counts(attackers, counts, "attacker"),
        **grown,
        "key_parts": part_list(spark, parts),
        "session_remap": merged.remap,
        "stray_days": incremental.remap_sessions(strays, merged.remap),
        "quarantine": validated.filter(F.col("reject_reason").isNotNull()),
        "ingest_counts": clean.ingest_counts(validated),
    }
    return snapshots.write_batch(spark, store, batch_id, tables, sort_by=_SORT)


def attempt_days(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of every day of a snapshot's attempts."""
    return {row["day"]: row["folder"] for row in spark.read.parquet(f"{folder}/attempt_days").collect()}


def part_list(spark: SparkSession, parts: dict[str, list[str]]) -> DataFrame:
    """``(name, folder)`` rows of growing tables, to be written with a batch."""
    return spark.createDataFrame([(name, path) for name, paths in parts.items() for path in paths], "name string, folder string").coalesce(1)


def key_parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The folders that hold a snapshot's keys and key links."""
    rows = spark.read.parquet(f"{folder}/key_parts").collect()
    return {name: [row["folder"] for row in rows if row["name"] == name] for name in GROWING}


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    out = {name: spark.read.parquet(f"{folder}/{name}") for name in ["sessions", "attackers", "stray_days"]}
    out |= {name: spark.read.schema(GROWING[name]).parquet(*paths) for name, paths in key_parts(spark, folder).items()}
    out["attempts"] = snapshots.read_days(spark, attempt_days(spark, folder), schemas.ATTEMPTS)
    return out


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole feed of a data folder with no prior tables; returns the written attempts."""
    store = fresh_folder(spark, "ingest")
    folder = ingest_feed(
        spark, read_table(spark, root, "auth_events"), read_table(spark, root, "blacklist_rules"),
        read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records"), store,
    )
    return read_snapshot(spark, folder)["attempts"]


def stored_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "attempts": read_table(spark, root, "stored_attempts"),
        "sessions": read_table(spark, root, "stored_sessions"),
        "attackers": read_table(spark, root, "stored_attackers"),
        "pubkeys": read_table(spark, root, "stored_pubkeys"),
    }


def ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed of a data folder into its stored tables; returns the sessions after the merge."""
    store = fresh_folder(spark, "incremental")
    folder = merge_feed(
        spark, read_table(spark, root, "auth_events"), read_table(spark, root, "blacklist_rules"),
        read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records"),
        stored_state(spark, root), store, batch_id="1",
    )
    return read_snapshot(spark, folder)["sessions"]


def _new_attempts(spark: SparkSession, root: str) -> DataFrame:
    """What sessions, attackers and counters need of the feed's accepted attempts: id, attacker, sensor and date.

    They are written once and read back, as each of the tables looks at them several times.
    """
    accepted = clean.accepted_attempts(read_table(spark, root, "auth_events"), read_table(spark, root, "blacklist_rules"))
    rows = clean.dedupe_records(accepted.select(F.col("event_id").alias("id"), *sessions.SESSION_KEYS, "date"))
    folder = fresh_folder(spark, "new-attempts")
    snapshots.write_table(rows, folder)
    return spark.read.parquet(folder)


def merge_attackers(spark: SparkSession, root: str) -> DataFrame:
    return incremental.merge_attackers(
        read_table(spark, root, "stored_attackers"), _new_attempts(spark, root),
        read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records"),
    )


def merge_sessions(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return incremental.merge_sessions(read_table(spark, root, "stored_sessions"), _new_attempts(spark, root), materialize=True).sessions


def add_attempt_counts(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    new_attempts = _new_attempts(spark, root)
    merged = incremental.merge_sessions(read_table(spark, root, "stored_sessions"), new_attempts, materialize=True)
    attackers = incremental.merge_attackers(
        read_table(spark, root, "stored_attackers"), new_attempts,
        read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records"),
    )
    inserted = incremental.relabel_attempts(new_attempts.withColumn("session_id", F.lit(None).cast("long")), merged.labels)
    return incremental.add_attempt_counts(attackers, merged.sessions, inserted)


def retract_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the retraction requests: write the remaining attempts, return the lowered counters."""
    result = incremental.retract_attempts(
        read_table(spark, root, "stored_attempts"), read_table(spark, root, "stored_attackers"),
        read_table(spark, root, "stored_sessions"), read_table(spark, root, "attempt_retractions"),
    )
    store = fresh_folder(spark, "retract")
    snapshots.write_batch(spark, store, "0", {"attempts": _with_day(result.attempts)}, partition_by={"attempts": ["day"]}, sort_by=_SORT)
    return result.counts


def rebuild_from_attempts(spark: SparkSession, root: str, gap: int = SESSION_GAP) -> DataFrame:
    """Write attempts, sessions and attackers anew as one snapshot, wholly from the stored attempts; returns the sessions.

    Old session ids, counters and time bounds have no influence.
    """
    store = fresh_folder(spark, "rebuild")
    folder = snapshots.batch_path(store, "0")
    relabelled = rebuild.relabel_attempts(read_table(spark, root, "stored_attempts"), gap)
    days = snapshots.write_days(_with_day(relabelled), f"{folder}/attempts", ["id"], {})
    attempts = snapshots.read_days(spark, days, schemas.ATTEMPTS)
    attackers = rebuild.rebuild_attackers(
        attempts, read_table(spark, root, "stored_attackers"), read_table(spark, root, "geo_blocks"), read_table(spark, root, "ptr_records"))
    tables = {
        "attempt_days": snapshots.day_list(spark, days),
        "sessions": sessions.build_sessions(attempts.withColumnRenamed("id", "event_id")),
        "attackers": attackers,
    }
    snapshots.write_batch(spark, store, "0", tables, sort_by=_SORT)
    return snapshots.read_batch_table(spark, store, "0", "sessions")
