"""Reading landed feed files.

Feeds land as JSON lines (one object per record, NULL fields may be omitted)
or Parquet. The schema is always explicit. A line that is not valid JSON does
not fail the job: it becomes a row whose columns are all NULL and whose
``reject_reason`` is ``malformed``, ready for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trapline import schemas
from trapline.operators.clean import MALFORMED

CORRUPT = "_corrupt_record"


def read_events(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Feed records of every file under ``path`` plus ``reject_reason`` (``malformed`` or NULL)."""
    if fmt == "parquet":
        return spark.read.schema(schemas.FEED).parquet(path).withColumn("reject_reason", F.lit(None).cast("string"))
    schema = StructType(schemas.FEED.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    bad = F.col(CORRUPT).isNotNull()
    return raw.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in schemas.FEED_COLUMNS],
        F.when(bad, F.lit(MALFORMED)).alias("reject_reason"),
    )
