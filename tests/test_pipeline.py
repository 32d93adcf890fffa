import datetime as dt
import tempfile

import pytest

from compare import assert_matches_sql, duck
from ordermart import schemas
from ordermart.jobs import pipeline as jobs
from ordermart.plans import incremental, refresh
from ordermart.sinks import files
from ordermart.sources.tables import read_raw_inputs


def _scratch():
    return tempfile.mkdtemp(prefix="ordermart-test-")


@pytest.mark.parametrize("name", ["star_schema_refresh", "output_validation", "warehouse_reload", "run_stamp"])
def test_job_matches_reference_sql(spark, sf01, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sf01, getattr(jobs, name.upper() + "_SQL"))


def test_rerun_gives_the_same_tables_and_record_last(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = _scratch()
    t = dt.datetime(2018, 9, 1, 2, 0, 0)
    first = refresh.refresh_star_schema(spark, read_raw_inputs(spark, root), out, "20180901_020000", t)
    snap = {n: sorted(map(tuple, files.read_parquet(spark, f"{out}/{n}", s).collect()), key=repr)
            for n, s in schemas.OUTPUT_TABLES.items()}
    second = refresh.refresh_star_schema(spark, read_raw_inputs(spark, root), out, "20180901_020000", t)
    again = {n: sorted(map(tuple, files.read_parquet(spark, f"{out}/{n}", s).collect()), key=repr)
             for n, s in schemas.OUTPUT_TABLES.items()}
    assert snap == again
    assert first.total_orders == second.total_orders
    rec = spark.read.json(f"{out}/metrics/20180901_020000").collect()
    assert len(rec) == 1 and rec[0]["execution_timestamp"] == "2018-09-01T02:00:00"
    assert rec[0]["warehouse_enabled"] is False


def test_validation_reports_empty_and_missing_outputs(spark):
    out = _scratch()
    spark.createDataFrame([], schemas.FACT_REVIEWS).write.parquet(f"{out}/fact_reviews")
    rows = {r.table_name: r for r in refresh.validate_outputs(spark, out).collect()}
    assert (rows["fact_reviews"].row_count, rows["fact_reviews"].ok, rows["fact_reviews"].error) == (0, False, None)
    assert rows["fact_orders"].row_count == 0 and rows["fact_orders"].ok is False
    assert rows["fact_orders"].error
    with pytest.raises(RuntimeError):
        refresh.validate_outputs(spark, out, strict=True)


def test_reload_twice_never_doubles_and_missing_source_fails_alone(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = _scratch()
    refresh.write_outputs(read_raw_inputs(spark, root), out)
    loc = f"{_scratch()}/wh"
    first = {r.table_name: r for r in refresh.reload_tables(spark, out, "ordermart_test_wh", loc).collect()}
    second = {r.table_name: r for r in refresh.reload_tables(spark, out, "ordermart_test_wh", loc).collect()}
    assert first == second and all(r.ok for r in second.values())
    missing = refresh.reload_tables(spark, out + "-nothing", "ordermart_test_wh", loc,
                                    names=("dim_sellers",)).collect()[0]
    assert missing.ok is False and missing.error and missing.loaded_rows == second["dim_sellers"].loaded_rows


def _fact_rows(spark, rows):
    base = {f.name: None for f in schemas.FACT_ORDERS.fields}
    out = []
    for order_id, year, month, status in rows:
        r = dict(base, order_id=order_id, customer_id="c", order_status=status, year=year, month=month,
                 order_purchase_timestamp=dt.datetime(year, month, 2), total_items=0, total_price=0.0,
                 total_freight=0.0, total_order_value=0.0, total_payment=0.0, is_delayed=False)
        out.append(tuple(r[f.name] for f in schemas.FACT_ORDERS.fields))
    return spark.createDataFrame(out, schemas.FACT_ORDERS)


def test_static_rewrite_removes_old_months(spark):
    path = f"{_scratch()}/fact"
    files.write_partitioned(_fact_rows(spark, [("a", 2018, 1, "x"), ("b", 2018, 2, "x")]), path)
    files.write_partitioned(_fact_rows(spark, [("c", 2018, 1, "x")]), path)
    assert sorted(r.order_id for r in incremental.read_fact(spark, path).collect()) == ["c"]


def test_month_overwrite_keeps_other_months(spark):
    path = f"{_scratch()}/fact"
    files.write_partitioned(_fact_rows(spark, [("a", 2018, 1, "x"), ("b", 2018, 2, "x")]), path)
    incremental.overwrite_months(_fact_rows(spark, [("c", 2018, 1, "y")]), path)
    incremental.overwrite_months(_fact_rows(spark, [("c", 2018, 1, "y")]), path)
    assert sorted(r.order_id for r in incremental.read_fact(spark, path).collect()) == ["b", "c"]


def test_upsert_replaces_moves_and_adds(spark):
    path = f"{_scratch()}/fact"
    files.write_partitioned(_fact_rows(spark, [("a", 2018, 1, "x"), ("b", 2018, 2, "x"), ("k", 2018, 3, "x")]), path)
    newer = _fact_rows(spark, [("a", 2018, 4, "moved"), ("b", 2018, 2, "new"), ("n", 2018, 5, "added")])
    incremental.upsert_orders(spark, newer, path)
    once = sorted((r.order_id, r.month, r.order_status) for r in incremental.read_fact(spark, path).collect())
    incremental.upsert_orders(spark, newer, path)
    twice = sorted((r.order_id, r.month, r.order_status) for r in incremental.read_fact(spark, path).collect())
    assert once == twice == [("a", 4, "moved"), ("b", 2, "new"), ("k", 3, "x"), ("n", 5, "added")]


def test_run_history_reads_latest_per_id(spark):
    out = _scratch()
    for eid, n in [("e1", 1), ("e2", 2), ("e1", 3)]:
        rec = spark.createDataFrame([(eid, f"t{n}", None)], "execution_id string, execution_timestamp string, "
                                                           "output_path string")
        files.write_json_record(rec, out, eid)
    got = {r.execution_id: r.execution_timestamp for r in refresh.read_run_history(spark, out).collect()}
    assert got == {"e1": "t3", "e2": "t2"}


def test_command_line_refresh_and_ingest(spark, data_root):
    from ordermart import cli

    out = _scratch()
    assert cli.main(["refresh", "--input", f"{data_root}/sf0.001", "--output", out,
                     "--execution-id", "cli", "--run-time", "2018-09-01T02:00:00"]) == 0
    assert spark.read.json(f"{out}/metrics/cli").first()["execution_id"] == "cli"
    landing = _scratch()
    assert cli.main(["ingest", "--archives", f"{data_root}/sf0.001/snapshot_archives.parquet",
                     "--landing", landing]) == 0
    assert spark.read.json(f"{landing}/_manifests/execution_id=ingest").count() >= 1


def test_observed_fact_count_is_the_count_before_the_purchase_filter(spark, sf01):
    from ordermart.jobs import orders as order_jobs
    from ordermart.operators import orders as order_ops

    rows = order_ops.order_fact_rows(*order_jobs.order_fact_inputs(spark, sf01))
    path = f"{_scratch()}/fact"
    assert refresh.store_order_fact(rows, path) == rows.count()
    assert incremental.read_fact(spark, path).count() == rows.where("order_purchase_timestamp is not null").count()


def test_run_record_agrees_with_counts_of_the_raw_tables(spark, sf01):
    record = jobs.run_statistics_record(spark, sf01).first()
    count = lambda sql: duck(sf01).execute(sql).fetchone()[0]
    assert record["total_reviews"] == record["tables_fact_reviews"] == count("SELECT count(*) FROM order_reviews")
    assert record["reviews_with_sentiment"] == count(
        "SELECT count(*) FROM order_reviews WHERE length(trim(review_comment_message, ' ')) > 20")
    assert record["total_products"] == record["tables_dim_products"] == count(
        "SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (product_name_length, product_description_length, product_photos_qty) FROM products)")
    assert (record["successful_loads"], record["failed_loads"]) == (5, 0)


def test_a_stopped_rerun_leaves_no_record_of_completion(spark, data_root):
    out, t = _scratch(), dt.datetime(2018, 9, 1, 2)
    inputs = read_raw_inputs(spark, f"{data_root}/sf0.001")
    refresh.refresh_star_schema(spark, inputs, out, "20180901_020000", t)
    with pytest.raises(Exception):
        refresh.refresh_star_schema(spark, inputs | {"products": inputs["sellers"]}, out, "20180901_020000", t)
    assert refresh.read_run_history(spark, refresh.metrics_root(out)).count() == 0
