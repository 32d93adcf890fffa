"""File sinks: whole-dataset and per-partition Parquet writes, JSON run records."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("year", "month"),
                      dynamic: bool = False, rebalance: bool = True) -> None:
    """Partitioned Parquet write (``year=2018/month=1``, not zero-padded).

    ``dynamic=False`` replaces the whole dataset, so partitions missing from the
    new data disappear; ``dynamic=True`` replaces only the partitions present in
    ``df``. The rebalance hint lets adaptive execution cut even-sized write
    tasks grouped by partition values, so each task writes few folders and a
    busy month is split over several tasks instead of one. Pass
    ``rebalance=False`` when ``df`` is already rebalanced.
    """
    mode = "dynamic" if dynamic else "static"
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", mode)
       .partitionBy(*partition_cols)
       .parquet(path))


def write_with_count(df: DataFrame, name: str, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows that passed through it.

    The count is gathered during the write itself (an Observation), so the
    data is not scanned a second time.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json_record(record: DataFrame, root: str, execution_id: str) -> str:
    """Write a run record as one JSON document under ``<root>/<execution_id>``.

    Null fields are kept. Writing the same id again replaces that document, so
    the history holds one record per execution.
    """
    path = f"{root.rstrip('/')}/{execution_id}"
    (record.coalesce(1).write.mode("overwrite")
           .option("ignoreNullFields", "false").json(path))
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the data only
    once, and the copy survives the loss of any executor.
    """
    from ordermart.session import work_dir

    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a stored table so that a stop at any point loses no row; ``df`` may be computed from it.

    The new rows are first stored beside the table and marked as complete.
    """
    df.write.mode("overwrite").parquet(f"{path}-next")
    _mark_ready(df.sparkSession, path, True)
    finish_table_replacement(df.sparkSession, path, df.schema)


def finish_table_replacement(spark: SparkSession, path: str, schema: StructType) -> None:
    """Carry out a :func:`replace_table` that was stopped after its rows were complete; else does nothing.

    Call this before reading a table that is to be replaced.
    """
    try:
        ready = not spark.read.schema("ready boolean").parquet(f"{path}-next-ready").isEmpty()
    except AnalysisException:
        return
    if ready:
        overwrite_parquet(read_parquet(spark, f"{path}-next", schema), path)
        _mark_ready(spark, path, False)


def _mark_ready(spark: SparkSession, path: str, ready: bool) -> None:
    marks = spark.createDataFrame([(True,)] if ready else [], "ready boolean")
    marks.coalesce(1).write.mode("overwrite").parquet(f"{path}-next-ready")


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, partition_cols: tuple[str, ...],
                       arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace whole partitions of a stored table so that a stop at any point loses no row.

    ``rows`` are all rows of the ``touched`` partitions from now on; both may be
    computed from the table itself. Spark deletes a partition before it moves
    the new files in, so the rows are first stored beside the table. The list of
    partitions, one small file written last, says that this copy is complete.
    ``arrange`` may deal the rows over the tasks that write the files.
    """
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_pending")
    touched.select(*partition_cols).distinct().coalesce(1).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/_pending_partitions")
    finish_replacement(rows.sparkSession, path, rows.schema, partition_cols, arrange)


def finish_replacement(spark: SparkSession, path: str, schema: StructType, partition_cols: tuple[str, ...],
                       arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Carry out a replacement that is stored but not finished; does nothing if there is none.

    Call this before reading a table that is to be changed.
    """
    listed = f"{path.rstrip('/')}/_pending_partitions"
    list_schema = StructType([schema[c] for c in partition_cols])
    try:
        touched = [tuple(r) for r in spark.read.schema(list_schema).parquet(listed).collect()]
    except AnalysisException:
        return
    if not touched:
        return
    rows = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/_pending")
    write_partitioned(arrange(rows) if arrange else rows, path, partition_cols, dynamic=True, rebalance=arrange is None)
    filled = {tuple(r) for r in rows.select(*partition_cols).distinct().collect()}
    _empty_partitions(spark, path, schema, partition_cols, [t for t in touched if t not in filled])
    spark.createDataFrame([], list_schema).write.mode("overwrite").parquet(listed)


def _empty_partitions(spark: SparkSession, path: str, schema: StructType, partition_cols: tuple[str, ...],
                      partitions: list[tuple]) -> None:
    """Empty the given partitions through a static ``INSERT OVERWRITE`` of no rows."""
    if not partitions:
        return
    table = f"ordermart_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name not in partition_cols)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
    try:
        for values in partitions:
            spec = ", ".join(f"{c}={v}" for c, v in zip(partition_cols, values))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {no_rows} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
