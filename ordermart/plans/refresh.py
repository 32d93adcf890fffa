"""The full daily refresh: raw extracts -> order and review facts, three
dimensions, read-back validation and one run statistics record.

Every output is fully replaced, so a run stopped part-way is repaired by
running it again; the statistics record is written last and marks a run as
complete. Counts the record needs are observed during the writes themselves
(``Observation``), so no table is scanned a second time just to be counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ordermart import schemas
from ordermart.functions import times
from ordermart.operators import geo, orders, reviews
from ordermart.sinks import files

OUTPUT_NAMES = tuple(schemas.OUTPUT_TABLES)

VALIDATION = StructType([StructField("table_name", StringType()), StructField("row_count", LongType()),
                         StructField("ok", BooleanType()), StructField("error", StringType())])

STATISTICS = StructType([
    StructField("execution_id", StringType()), StructField("execution_timestamp", StringType()),
    StructField("output_path", StringType()), StructField("warehouse_enabled", BooleanType()),
    StructField("total_orders", LongType()), StructField("total_customers", LongType()),
    StructField("total_products", LongType()), StructField("total_sellers", LongType()),
    StructField("total_reviews", LongType()), StructField("reviews_with_sentiment", LongType()),
    StructField("tables_fact_orders", LongType()), StructField("tables_fact_reviews", LongType()),
    StructField("tables_dim_customers", LongType()), StructField("tables_dim_products", LongType()),
    StructField("tables_dim_sellers", LongType()), StructField("successful_loads", IntegerType()),
    StructField("failed_loads", IntegerType()),
])


@dataclass
class RefreshResult:
    output_root: str
    execution_id: str
    total_orders: int
    total_reviews: int
    reviews_with_sentiment: int
    validation: DataFrame
    statistics: DataFrame


def output_path(output_root: str, name: str) -> str:
    """Folder of one output table under the output root."""
    return f"{output_root.rstrip('/')}/{name}"


def metrics_root(output_root: str) -> str:
    """Folder holding the run records under the output root."""
    return f"{output_root.rstrip('/')}/metrics"


def run_stamp(run_time: dt.datetime) -> tuple[str, str]:
    """Execution id ``yyyyMMdd_HHmmss`` and ISO text (fraction only when not zero)."""
    return run_time.strftime("%Y%m%d_%H%M%S"), run_time.isoformat()


def run_stamps(df: DataFrame, ts_col: str) -> DataFrame:
    """Column form of :func:`run_stamp` for a table of start times."""
    return df.select("*", times.execution_id(ts_col).alias("execution_id"),
                     times.iso_time_text(ts_col).alias("iso_time"))


def store_order_fact(fact_rows: DataFrame, path: str) -> int:
    """Store the order fact partitioned by year and month, replacing the whole
    dataset, and return the row count before the purchase-time filter.

    The count is observed after the rebalancing shuffle, inside the write
    stage itself, so a map stage re-run after a lost executor cannot count
    rows twice.
    """
    ts = F.col("order_purchase_timestamp")
    partitioned = (fact_rows.withColumns({"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int")})
                   .hint("rebalance", "year", "month"))
    seen = Observation("order_fact_rows")
    observed = partitioned.observe(seen, F.count(F.lit(1)).alias("n"))
    files.write_partitioned(observed.where(ts.isNotNull()), path, rebalance=False)
    return int(seen.get["n"])


def write_outputs(inputs: dict[str, DataFrame], output_root: str,
                  scorer: Callable[[str], str] | None = None) -> dict[str, int]:
    """Build and store the five tables in order; return counts observed while writing.

    ``scorer`` replaces the keyword scoring of reviews (see ``reviews.review_fact``).
    """
    fact_rows = orders.order_fact_rows(inputs["orders"], inputs["customers"], inputs["order_items"],
                                       inputs["payments"])
    total_orders = store_order_fact(fact_rows, output_path(output_root, "fact_orders"))

    fact_reviews = reviews.review_fact(inputs["reviews"], scorer=scorer)
    seen_reviews = Observation("fact_reviews")
    observed_reviews = fact_reviews.observe(
        seen_reviews, F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ai_sentiment").isNotNull()).alias("scored"))
    files.overwrite_parquet(observed_reviews, output_path(output_root, "fact_reviews"))

    # Centroids are bounded (one row per five-digit prefix) and used twice:
    # materialize them once in the shared checkpoint folder.
    centroids = files.materialize(geo.zip_centroids(inputs["geolocation"]), "centroids")
    files.overwrite_parquet(geo.customer_dimension(inputs["customers"], centroids),
                            output_path(output_root, "dim_customers"))
    files.overwrite_parquet(geo.product_dimension(inputs["products"]), output_path(output_root, "dim_products"))
    files.overwrite_parquet(geo.seller_dimension(inputs["sellers"], centroids),
                            output_path(output_root, "dim_sellers"))
    return {"total_orders": total_orders,
            "total_reviews": int(seen_reviews.get["n"]),
            "reviews_with_sentiment": int(seen_reviews.get["scored"])}


def validate_outputs(spark: SparkSession, output_root: str, names: tuple[str, ...] = OUTPUT_NAMES,
                     strict: bool = False) -> DataFrame:
    """Read each output back with its declared schema and count it.

    A missing or unreadable output counts 0 with its error message; an empty
    one counts 0 with no error. One failure does not stop the others; with
    ``strict`` the run fails when any output is not ok.
    """
    rows = []
    for name in names:
        try:
            n = files.read_parquet(spark, output_path(output_root, name), schemas.OUTPUT_TABLES[name]).count()
            rows.append((name, n, n > 0, None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            rows.append((name, 0, False, message or type(exc).__name__))
    if strict and not all(r[2] for r in rows):
        failed = ", ".join(r[0] for r in rows if not r[2])
        raise RuntimeError(f"output validation failed for: {failed}")
    return spark.createDataFrame(rows, VALIDATION)


def statistics_record(spark: SparkSession, execution_id: str, run_time: dt.datetime, output_root: str,
                      counts: dict[str, int], validation: DataFrame) -> DataFrame:
    """The one-row run record from observed counts and the validation table."""
    v = {r.table_name: (r.row_count, r.ok) for r in validation.collect()}
    _eid, iso = run_stamp(run_time)
    ok = sum(1 for _n, good in v.values() if good)
    row = (execution_id, iso, output_root, False, counts["total_orders"],
           v["dim_customers"][0], v["dim_products"][0], v["dim_sellers"][0],
           counts["total_reviews"], counts["reviews_with_sentiment"],
           v["fact_orders"][0], v["fact_reviews"][0], v["dim_customers"][0], v["dim_products"][0],
           v["dim_sellers"][0], ok, len(v) - ok)
    return spark.createDataFrame([row], STATISTICS)


def refresh_star_schema(spark: SparkSession, inputs: dict[str, DataFrame], output_root: str,
                        execution_id: str, run_time: dt.datetime, strict: bool = False,
                        scorer: Callable[[str], str] | None = None) -> RefreshResult:
    """Run the whole refresh and write the statistics record last.

    An earlier record of the same execution is emptied first: while tables are
    being replaced, no record says that the run is complete.
    """
    files.write_json_record(spark.createDataFrame([], STATISTICS), metrics_root(output_root), execution_id)
    counts = write_outputs(inputs, output_root, scorer)
    validation = validate_outputs(spark, output_root, strict=strict)
    stats = statistics_record(spark, execution_id, run_time, output_root, counts, validation)
    files.write_json_record(stats, metrics_root(output_root), execution_id)
    return RefreshResult(output_root, execution_id, counts["total_orders"], counts["total_reviews"],
                         counts["reviews_with_sentiment"], validation, stats)


def read_run_history(spark: SparkSession, metrics: str) -> DataFrame:
    """All stored run records, one row per execution id (a rewritten id keeps its latest file)."""
    records = (spark.read.schema(STATISTICS).json(f"{metrics.rstrip('/')}/*")
               .select("*", F.col("_metadata.file_modification_time").alias("_written")))
    latest = records.groupBy("execution_id").agg(F.max_by(F.struct(*STATISTICS.fieldNames()), "_written").alias("r"))
    return latest.select(*[F.col("r").getField(c).alias(c) for c in STATISTICS.fieldNames()])


def reload_tables(spark: SparkSession, output_root: str, database: str, location: str,
                  names: tuple[str, ...] = OUTPUT_NAMES) -> DataFrame:
    """Empty and reload each catalog table from its Parquet output, one status row per table.

    Each target is overwritten with exactly its source rows, so reloading twice
    never doubles rows. A missing source leaves its target untouched and the
    other tables still load. Overwrites are per table, not one transaction.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for name in names:
        target = f"{database}.{name}"
        try:
            source = files.read_parquet(spark, output_path(output_root, name), schemas.OUTPUT_TABLES[name])
            source.columns  # resolves the source before the target is touched
            writer = source.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}")
            if name == "fact_orders":
                writer = writer.partitionBy("year", "month")
            writer.saveAsTable(target)
            rows.append((name, spark.table(target).count(), True, None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            loaded = spark.table(target).count() if spark.catalog.tableExists(target) else 0
            rows.append((name, loaded, False, message))
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint, ok boolean, error string")
