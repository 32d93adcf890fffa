"""Refresh jobs: the full star-schema refresh, its validation, run record,
warehouse reload and run stamps."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.orders import read_order_fact
from ordermart.plans import refresh, sharing
from ordermart.session import work_dir
from ordermart.sources.tables import read_raw_inputs, read_table

WAREHOUSE_DATABASE = "ordermart_warehouse"


def run_time_of(spark: SparkSession, root: str) -> dt.datetime:
    """The run's start time: when the latest snapshot archive was received."""
    latest = read_table(spark, root, "snapshot_archives").agg(F.max("received_at")).first()[0]
    return latest if latest is not None else dt.datetime(1970, 1, 1)


def refresh_output_root(spark: SparkSession, execution_id: str) -> str:
    """A fresh output folder for one run of the job, named after the execution id.

    Each call gets its own folder so concurrent runs never write into each
    other's tables; rerunning ``refresh_star_schema`` into one folder gives
    the same tables.
    """
    return work_dir(spark, f"star_schema-{execution_id}")


def run_refresh(spark: SparkSession, root: str) -> refresh.RefreshResult:
    """Run the full refresh of the given tables into a fresh output folder."""
    run_time = run_time_of(spark, root)
    execution_id, _iso = refresh.run_stamp(run_time)
    return refresh.refresh_star_schema(spark, read_raw_inputs(spark, root),
                                       refresh_output_root(spark, execution_id), execution_id, run_time)


def star_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh; one row per output table with its read-back row count."""
    return run_refresh(spark, root).validation.select("table_name", "row_count")


def star_schema_pseudonymized(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Build the star schema and a copy of it for outsiders; returns the copy's order fact.

    Without a ``key`` a new random one is used, which nobody can use again.
    """
    built, shared = (work_dir(spark, name) for name in ("star_schema", "shared-schema"))
    refresh.write_outputs(read_raw_inputs(spark, root), built)
    sharing.share_star_schema(spark, built, shared, key or secrets.token_bytes(32))
    return read_order_fact(spark, refresh.output_path(shared, "fact_orders"))


def output_validation(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh, then report row count, success and read error per output."""
    result = run_refresh(spark, root)
    return refresh.validate_outputs(spark, result.output_root)


def run_statistics_record(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh and return its one-row statistics record."""
    return run_refresh(spark, root).statistics


def warehouse_reload(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh, then empty and reload one catalog table per output."""
    result = run_refresh(spark, root)
    location = f"{result.output_root}/warehouse"
    return refresh.reload_tables(spark, result.output_root, WAREHOUSE_DATABASE, location)


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Execution id and ISO time text of each received archive, taken as a run start."""
    archives = read_table(spark, root, "snapshot_archives").select("archive_id", "received_at")
    return refresh.run_stamps(archives, "received_at").select("archive_id", "execution_id", "iso_time")


RUN_STAMP_SQL = """
SELECT archive_id, strftime(received_at, '%Y%m%d_%H%M%S') AS execution_id,
       CASE WHEN microsecond(received_at) % 1000000 = 0 THEN strftime(received_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') END AS iso_time
FROM snapshot_archives"""


def _output_counts_sql() -> str:
    from ordermart.jobs import geo as g
    from ordermart.jobs import orders as o
    from ordermart.jobs import reviews as r
    return f"""
WITH fo AS ({o.ORDERS_FACT_BUILD_SQL}),
fr AS ({r.REVIEWS_FACT_BUILD_SQL}),
dc AS ({g.CUSTOMER_DIMENSION_BUILD_SQL}),
dp AS ({g.PRODUCT_DIMENSION_BUILD_SQL}),
ds AS ({g.SELLER_DIMENSION_BUILD_SQL}),
counts AS (
  SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM fo) AS row_count
  UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM fr)
  UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dc)
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dp)
  UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM ds))"""


STAR_SCHEMA_REFRESH_SQL = _output_counts_sql() + " SELECT * FROM counts"
OUTPUT_VALIDATION_SQL = (_output_counts_sql() +
                         " SELECT table_name, row_count, row_count > 0 AS ok, NULL::VARCHAR AS error FROM counts")
WAREHOUSE_RELOAD_SQL = (_output_counts_sql() +
                        " SELECT table_name, row_count AS loaded_rows, true AS ok, NULL::VARCHAR AS error FROM counts")
