"""Loading the geolocation CSV files and the country table.

The CSVs are Latin-1 with two preamble lines (a copyright note and a
header). Fields bind by position. A line whose first field is not an integer
is not data and is dropped; more than two such lines in a file mean it is not
what we expect, and the load fails rather than silently losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline import schemas

PREAMBLE_LINES = 2
_INTEGER = r"^[0-9]+\z"


class BadGeoFile(ValueError):
    """A geolocation CSV has more non-data lines than its preamble."""


def _raw_csv(spark: SparkSession, path: str, columns: int) -> DataFrame:
    names = [f"_c{i}" for i in range(columns)]
    schema = ", ".join(f"{n} string" for n in names)
    return (
        spark.read.schema(schema)
        .option("encoding", "ISO-8859-1")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        # An unquoted empty field is NULL, a quoted one ("") an empty string.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        # A quote inside a quoted field is written twice.
        .option("escape", '"')
        .csv(path)
    )


def _data_lines(raw: DataFrame, what: str) -> DataFrame:
    is_data = F.coalesce(F.col("_c0").rlike(_INTEGER), F.lit(False))
    per_file = raw.filter(~is_data).groupBy("_metadata.file_path").count()
    if not per_file.filter(F.col("count") > PREAMBLE_LINES).isEmpty():
        raise BadGeoFile(f"{what}: a file has more than {PREAMBLE_LINES} lines that are not data")
    return raw.filter(is_data)


def load_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Address ranges ``(start_ip, end_ip, loc_id)``; repeated lines stay repeated."""
    data = _data_lines(_raw_csv(spark, path, 3), path)
    return data.select(
        F.col("_c0").try_cast("long").alias("start_ip"),
        F.col("_c1").try_cast("long").alias("end_ip"),
        F.col("_c2").try_cast("long").alias("loc_id"),
    )


def load_locations(spark: SparkSession, path: str) -> DataFrame:
    """Locations: text kept exactly, ``NA`` included; empty codes become NULL.

    A quoted empty text field (``""``) stays an empty string, an unquoted one becomes NULL.
    """
    data = _data_lines(_raw_csv(spark, path, 9), path)

    def text(i: int) -> F.Column:
        return F.col(f"_c{i}")

    return data.select(
        F.col("_c0").try_cast("long").alias("loc_id"),
        text(1).alias("country"),
        text(2).alias("region"),
        text(3).alias("city"),
        text(4).alias("postal_code"),
        F.col("_c5").try_cast("double").alias("latitude"),
        F.col("_c6").try_cast("double").alias("longitude"),
        F.nullif(F.col("_c7"), F.lit("")).try_cast("long").alias("metro_code"),
        F.nullif(F.col("_c8"), F.lit("")).try_cast("int").alias("area_code"),
    )


CATCH_ALL = ("O1", "Other Country")


def load_countries(countries: DataFrame) -> DataFrame:
    """Code-to-name table with the catch-all code ``O1`` added when absent (names kept exactly)."""
    spark = countries.sparkSession
    extra = spark.createDataFrame([CATCH_ALL], schemas.COUNTRIES).join(countries.select("code"), "code", "left_anti")
    return countries.select("code", "country").unionByName(extra)
