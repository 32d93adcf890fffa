"""Merge the many small files of a partitioned table into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.sinks import files

PARTITIONS = ("year", "month")


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """``files``, ``rows`` and ``largest`` (most rows in a file) of every month of a stored order fact."""
    stored = files.read_parquet(spark, path, schemas.FACT_ORDERS)
    per_file = stored.groupBy(*PARTITIONS, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy(*PARTITIONS).agg(F.count("*").alias("files"), F.sum("n").alias("rows"), F.max("n").alias("largest"))


def compact_order_fact(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Give every month one file per started ``rows_per_file`` rows, without changing a row.

    Months that already have these files are not touched. The others are first
    stored beside the table, so a stop loses or repeats no row and running again
    completes the work. Rows are dealt evenly to one task per new file. Returns ``year``, ``month``, ``files_before``, ``files_after`` and
    ``row_count`` as read back.
    """
    needed = F.ceil(F.col("rows") / rows_per_file)

    def deal(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy(*PARTITIONS).agg(F.count("*").alias("rows")).select(*PARTITIONS, needed.alias("n")).orderBy(*PARTITIONS).collect()
        starts, total = [], 0
        for year, month, n in counts:
            starts.append((year, month, n, total))
            total += n
        if not total:
            return rows
        places = spark.createDataFrame(starts, "year int, month int, _files int, _first int")
        placed = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(places), list(PARTITIONS))
        target = (F.col("_first") + F.col("_row") % F.col("_files")).cast("int")
        return placed.withColumn("_task", target).repartitionById(total, "_task").select(*rows.columns)

    files.finish_replacement(spark, path, schemas.FACT_ORDERS, PARTITIONS, deal)
    before = files.materialize(month_files(spark, path), "files-before")
    scattered = files.materialize(before.where((F.col("files") != needed) | (F.col("largest") > 1.1 * rows_per_file)).select(*PARTITIONS), "scattered-months")
    if not scattered.isEmpty():
        stored = files.read_parquet(spark, path, schemas.FACT_ORDERS)
        files.replace_partitions(stored.join(F.broadcast(scattered), list(PARTITIONS), "left_semi").select(*stored.columns), scattered,
                                 path, PARTITIONS, deal)
    after = month_files(spark, path).select(*PARTITIONS, F.col("files").alias("files_after"), F.col("rows").alias("row_count"))
    return before.select(*PARTITIONS, F.col("files").alias("files_before")).join(after, list(PARTITIONS))
