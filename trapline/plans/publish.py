"""Jobs that publish tables or documents: compaction, repairs, geolocation refresh, report export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.operators import audit
from trapline.operators import reports as r
from trapline.plans.settings import ALIVE_DAYS, RECENT_DAYS, REPORT_AS_OF, TOP_COUNTRIES, TOP_CREDENTIALS, TOP_MARKERS
from trapline.plans.workspace import fresh_folder
from trapline.sources import geo_csv, snapshots
from trapline.sources.tables import read_table

# Key of each stored table, used to sort it when compacting.
TABLE_KEYS = {
    "stored_attempts": ["id"],
    "stored_sessions": ["id"],
    "stored_attackers": ["id"],
    "geo_blocks": ["start_ip", "end_ip", "loc_id"],
    "geo_locations": ["loc_id"],
}
# Target size of compacted files, in rows.
ROWS_PER_FILE = 1_000_000


def compact(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Range-partition on the key into about ``rows / ROWS_PER_FILE`` files, each sorted by key."""
    files = max(1, -(-rows // ROWS_PER_FILE))
    return df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)


def compact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the stored and geolocation tables into few key-sorted files; returns ``(table, rows)``.

    The rewritten tables form one new batch of a snapshot store, published by
    its marker only after every table is complete, so readers switch from
    the old files to the new ones in one step.
    """
    store = fresh_folder(spark, "compact")
    tables, counts = {}, []
    for name, keys in TABLE_KEYS.items():
        df = read_table(spark, root, name)
        n = df.count()
        tables[name] = compact(df, keys, n)
        counts.append((name, n))
    snapshots.write_batch(spark, store, "0", tables)
    written = [
        snapshots.read_batch_table(spark, store, "0", name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name in TABLE_KEYS
    ]
    result = written[0]
    for more in written[1:]:
        result = result.unionByName(more)
    return result


def write_repaired(spark: SparkSession, root: str, store: str, also: tuple[str, ...] = ()) -> str:
    """Repair the stored attackers and sessions and write both compacted, with the tables named in ``also``; returns the folder."""
    t = {name: read_table(spark, root, name) for name in ("stored_attempts", "stored_sessions", "stored_attackers", "geo_blocks", "ptr_records", *also)}
    fixed = audit.scrub_repair(t["stored_attempts"], t["stored_sessions"], t["stored_attackers"], t["geo_blocks"], t["ptr_records"])
    tables = {
        "attackers": compact(fixed.attackers, ["id"], t["stored_attackers"].count()),
        "sessions": compact(fixed.sessions, ["id"], t["stored_sessions"].count()),
    }
    return snapshots.write_batch(spark, store, "0", tables | {name: compact(t[name], TABLE_KEYS[name], t[name].count()) for name in also})


def scrub_repair(spark: SparkSession, root: str) -> DataFrame:
    """Level-2 repair of the stored attackers and sessions; writes both compacted, returns the attackers."""
    return spark.read.parquet(f"{write_repaired(spark, root, fresh_folder(spark, 'scrub'))}/attackers")


def load_countries(spark: SparkSession, root: str) -> DataFrame:
    return geo_csv.load_countries(read_table(spark, root, "country_names"))


def refresh_geolocation(spark: SparkSession, blocks_csv: str, locations_csv: str, attackers: DataFrame, store: str) -> DataFrame:
    """Load both geolocation CSVs, publish them together, relocate the attackers.

    Blocks and locations are written as one batch of a snapshot store with a
    single marker, so no reader sees new blocks with old locations. The
    attackers are then written with their fresh locations. Returns the
    geolocation audit against the new blocks: ``(id, ip, old, new)``.
    """
    blocks = geo_csv.load_blocks(spark, blocks_csv)
    locations = geo_csv.load_locations(spark, locations_csv)
    geo_folder = snapshots.write_batch(spark, f"{store}/geo", "0", {"geo_blocks": blocks, "geo_locations": locations})
    published = spark.read.parquet(f"{geo_folder}/geo_blocks")
    findings = audit.audit_geolocation(attackers, published)
    snapshots.write_batch(spark, f"{store}/attackers", "0", {"stored_attackers": audit.repair_geolocation(attackers, published)}, sort_by={"stored_attackers": ["id"]})
    return findings


def report_order(report: str) -> list[F.Column]:
    """Row order of each exported report."""
    return {
        "targets": [F.col("target")],
        "logins": [F.col("n").desc(), F.col("user").asc_nulls_first()],
        "passwords": [F.col("n").desc(), F.col("password").asc_nulls_first()],
        "credentials": [F.col("n").desc(), F.col("user").asc_nulls_first(), F.col("password").asc_nulls_first()],
        "general": [F.col("attempts")],
        "countries": [F.col("n").desc_nulls_last(), F.col("country")],
        "breakin": [F.col("n").desc(), F.col("country")],
        "weekdays": [F.col("weekday")],
        "hours": [F.col("hour")],
        "intensity": [F.col("n").desc_nulls_last(), F.col("code")],
        "regions": [F.col("code")],
        "markers": [F.col("n").desc_nulls_last(), F.col("loc_id")],
    }[report]


def _document(df: DataFrame, report: str, per_target: bool) -> DataFrame:
    """One JSON document per target (or one global document): the report's rows as JSON objects, in order."""
    keys = ["target"] if per_target else []
    cols = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*report_order(report))
    ranked = df.select(*keys, F.row_number().over(w).alias("_pos"), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("_json"))
    grouped = ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "_json"))).alias("_rows"))
    return grouped.select(
        F.lit(report).alias("report"),
        (F.col("target") if per_target else F.lit(None).cast("string")).alias("target"),
        F.size("_rows").cast("long").alias("n_rows"),
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda x: x["_json"]), ","), F.lit("]")).alias("doc"),
    )


REPORT_TABLES = ("stored_attempts", "stored_sessions", "stored_attackers", "geo_locations", "country_names")


def report_documents(tables: Mapping[str, DataFrame], as_of: int = REPORT_AS_OF, all_targets: bool = False) -> DataFrame:
    """Every report of one snapshot and one ``as_of`` as ``(report, target, n_rows, doc)``.

    ``tables`` holds the tables of ``REPORT_TABLES`` by name. Per-sensor reports cover the
    recent or alive sensors, or every sensor with ``all_targets``.

    The attempts are read three times: for pairs of user and password, whose shuffle all
    credential reports share, for the hours of the week, which are written once for all
    histograms, and for break-ins. Per-sensor parts are bounded (at most 250 rows), so each
    document is assembled by one small aggregation. Empty reports give no document.
    """
    att, ses, atk, loc, cty = (tables[name] for name in REPORT_TABLES)
    pairs = r.credential_counts(att)
    spark = att.sparkSession
    staged = fresh_folder(spark, "report-activity")
    snapshots.write_table(r.recent_activity(att, as_of, RECENT_DAYS), staged)
    activity = spark.read.parquet(staged)
    global_reports = {
        "targets": r.target_status(ses, as_of, RECENT_DAYS, ALIVE_DAYS),
        "logins": r.top_of_counts(pairs, ["user"], TOP_CREDENTIALS),
        "passwords": r.top_of_counts(pairs, ["password"], TOP_CREDENTIALS),
        "credentials": r.top_of_counts(pairs, ["user", "password"], TOP_CREDENTIALS),
        "general": r.general_stats_of_counts(pairs, atk, ses),
        "countries": r.top_countries(atk, loc, cty, TOP_COUNTRIES),
        "breakin": r.breakin_countries(att, atk, loc, cty, TOP_COUNTRIES),
        "weekdays": r.weekdays(activity, []),
        "hours": r.hours(activity, []),
        "intensity": r.country_intensity(atk, loc),
        "regions": r.map_regions(atk, loc, cty),
        "markers": r.map_markers(atk, loc, TOP_MARKERS),
    }
    recent, alive = ("all", "all") if all_targets else ("recent", "alive")
    alive_activity = r.scope_targets(activity, r.selected_targets(ses, as_of, alive))
    per_target = {
        "countries": r.top_countries_by_target(ses, atk, loc, cty, as_of, recent, TOP_COUNTRIES),
        "weekdays": r.weekdays(alive_activity, ["target"]),
        "hours": r.hours(alive_activity, ["target"]),
        "intensity": r.country_intensity_by_target(ses, atk, loc, as_of, alive),
        "regions": r.map_regions_by_target(ses, atk, loc, cty, as_of, alive),
        "markers": r.map_markers_by_target(ses, atk, loc, as_of, alive, TOP_MARKERS),
    }
    docs = [_document(df, name, False) for name, df in global_reports.items()]
    docs += [_document(df, name, True) for name, df in per_target.items()]
    result = docs[0]
    for more in docs[1:]:
        result = result.unionByName(more)
    return result.filter(F.col("n_rows") > 0)


def export_documents(documents: DataFrame, out: str) -> DataFrame:
    """Write each document to a folder of its own (``report=<name>/target=<sensor>``); returns ``(value, report, target)`` as written."""
    documents.select("report", "target", "doc").write.partitionBy("report", "target").text(out)
    return documents.sparkSession.read.schema("value string, report string, target string").text(out)


def generate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Export every report document into a fresh folder.

    Returns ``(report, target, n_rows)`` of the exported documents, read back
    from what was written: the reports are computed once, by the export.
    """
    documents = report_documents({name: read_table(spark, root, name) for name in REPORT_TABLES})
    written = export_documents(documents, fresh_folder(spark, "reports"))
    return written.select("report", "target", F.json_array_length("value").cast("long").alias("n_rows"))


def scheduled_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored tables, compact them, then export the reports of every sensor from the repaired tables.

    The repaired and compacted tables are complete before the first report is made.
    Returns ``(report, target, n_rows, total)`` of the exported documents; ``total`` sums
    their column ``n``, and is null without one.
    """
    work = fresh_folder(spark, "upkeep")
    folder = write_repaired(spark, root, f"{work}/tables", also=("geo_blocks", "geo_locations"))
    tables = {name: read_table(spark, root, name) for name in REPORT_TABLES} | {
        "stored_attackers": spark.read.parquet(f"{folder}/attackers"), "stored_sessions": spark.read.parquet(f"{folder}/sessions"),
        "geo_locations": spark.read.parquet(f"{folder}/geo_locations"),
    }
    written = export_documents(report_documents(tables, all_targets=True), f"{work}/reports")
    counts = F.array_compact(F.from_json("value", "array<struct<n: bigint>>")["n"])
    total = F.when(F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n))
    return written.select("report", "target", F.json_array_length("value").cast("long").alias("n_rows"), total.alias("total"))
