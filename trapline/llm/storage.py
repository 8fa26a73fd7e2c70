"""Reading tables of a data folder, and cutting a job into steps on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.plans.workspace import fresh_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write a step's rows under ``spark.checkpoint.dir`` and read them back.

    Later steps then start from files that outlive any executor, and a table
    that several steps read is computed once.

    Spark reads up to 4,096 rows of a Parquet row group at once. ``group_rows`` limits
    the groups of a table with large rows, so that a reader holds only so many.
    """
    path = fresh_folder(df.sparkSession, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
