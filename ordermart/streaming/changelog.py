"""Structured Streaming over the raw extracts, with restartable results.

Streaming aggregations run in ``update`` mode: each micro-batch emits only the
keys whose running result changed. :func:`run_to_changelog` stores these updates
as one small Parquet folder per micro-batch; nothing written earlier is touched.
A batch retried after a failure replaces its own folder with the same rows, and
the query's checkpoint makes a restart resume without loss or double counting.
:func:`latest_by_key` merges the folders once, into the newest row of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, root: str, table: str, schema: StructType,
                 max_files_per_trigger: int | None = 64) -> DataFrame:
    """Read ``<root>/<table>.parquet`` as a stream of files, at most ``max_files_per_trigger`` per micro-batch.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its parent folder filtered to that file name.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    return reader.parquet(path)


def run_to_changelog(updates: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode into ``sink``, processing everything available, then stop.

    Running results stay in RocksDB on the executors' disks, not in their heaps,
    unless the session names another state store.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch-{batch_id}")

    conf = updates.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, chosen or ROCKSDB)
    try:
        query = (updates.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(write_batch)
                 .trigger(availableNow=True)
                 .start())
    finally:
        if not chosen:
            conf.unset(STATE_STORE)
    query.awaitTermination()
    return query


def latest_by_key(spark: SparkSession, sink: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table: for each key, its newest update."""
    log = spark.read.schema(StructType(schema.fields + [StructField(BATCH, LongType())])).parquet(f"{sink.rstrip('/')}/batch-*")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return latest.select(*[F.col(c) if c in keys else F.col("latest")[c].alias(c) for c in schema.fieldNames()])


def run_append(rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append a stateless stream to a Parquet table (exactly once through the file
    sink's own log), processing everything available, then stop."""
    query = (rows.writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
