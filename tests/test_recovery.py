"""Stops in the middle of a write, damaged archives and scorers that cost money per call."""

import contextlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import geo, times
from ordermart.operators import reviews
from ordermart.plans import compaction, erasure
from ordermart.session import work_dir
from ordermart.sinks import files


def test_a_stop_between_delete_and_move_loses_no_row(spark, monkeypatch):
    path = work_dir(spark, "test-replace")
    old = spark.range(100).select("id", (F.col("id") % 4).cast("int").alias("bucket"))
    old.write.partitionBy("bucket").parquet(path)
    stored = spark.read.schema(old.schema).parquet(path)
    rows = stored.where("bucket < 2").union(spark.range(1000, 1010).select("id", F.lit(1).alias("bucket"))).where("bucket = 1")
    write = files.write_partitioned

    def stopped(new, target, *args, **kwargs):
        write(new.limit(1), target, *args, **kwargs)
        raise OSError("stopped after the old rows were deleted")

    monkeypatch.setattr(files, "write_partitioned", stopped)
    with pytest.raises(OSError):
        files.replace_partitions(rows, spark.createDataFrame([(0,), (1,)], "bucket int"), path, ("bucket",))
    monkeypatch.setattr(files, "write_partitioned", write)
    for _ in range(2):
        files.finish_replacement(spark, path, old.schema, ("bucket",))
        got = sorted(r["id"] for r in spark.read.schema(old.schema).parquet(path).collect())
        assert got == [i for i in range(100) if i % 4] + list(range(1000, 1010))


def test_updated_scores_survive_a_stop_and_are_not_paid_for_twice(spark, monkeypatch):
    path = work_dir(spark, "test-scores")
    texts = ["entrega muito boa e rápida", "produto ruim, quero devolver", "curto", None]
    raw = spark.createDataFrame([(f"r{i}", f"o{i}", i, t) for i, t in enumerate(texts)],
                                "review_id string, order_id string, review_score int, review_comment_message string")

    def scorer(text):
        return '{"sentiment": "new", "score": 1, "topics": []}'

    def other_scorer(text):
        return '{"sentiment": "other", "score": 0, "topics": []}'

    files.overwrite_parquet(reviews.review_fact(raw.where("review_id <> 'r1'"), scorer=other_scorer), path)
    overwrite = files.overwrite_parquet

    def stopped(df, target):
        overwrite(df.limit(0), target)
        raise OSError("stopped after the old rows were deleted")

    monkeypatch.setattr(files, "overwrite_parquet", stopped)
    with pytest.raises(OSError):
        reviews.update_review_fact(raw, path, scorer=scorer)
    monkeypatch.setattr(files, "overwrite_parquet", overwrite)
    reviews.update_review_fact(raw, path, scorer=other_scorer)
    got = {r["review_id"]: r["ai_sentiment"] for r in spark.read.parquet(path).collect()}
    assert got == {"r0": "other", "r1": "new", "r2": None, "r3": None}


def physical_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def zip_bytes(damage=None):
    """A ZIP made up for the test, with its first member intact, damaged or marked as encrypted."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("orders.csv", "order_id\n" + "a,b\n" * 500)
        z.writestr("products.csv", "product_id\n1\n")
    data = bytearray(out.getvalue())
    if damage == "damaged":
        data[42:50] = b"\xff" * 8
    if damage == "encrypted":
        data[6] |= 1
        data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_texts_that_end_in_a_line_break_are_no_times_or_zips(spark):
    row = spark.createDataFrame([("1037\n", "2018-01-01\n")], "z string, t string").select(geo.zip5("z"), times.parse_time("t")).first()
    assert tuple(row) == (None, None)


def test_reviews_are_split_once_and_scored_once(spark, sf01):
    table = spark.read.parquet(f"{sf01}/order_reviews.parquet")
    assert physical_plan(reviews.review_fact(table)).count("regexp_extract_all") == 1
    scored = reviews.review_fact(table, scorer=lambda comment: '{"sentiment": "neutral"}').where("ai_sentiment = 'neutral'")
    assert physical_plan(scored).count("ArrowEvalPython") == 1


def test_an_erasure_that_was_stopped_is_completed_by_running_again(spark, monkeypatch):
    out = work_dir(spark, "test-erasure")
    months = F.col("id") % 3 + 1
    persons = F.when(F.col("id") % 7 > 0, F.concat(F.lit("p"), F.col("id") % 7))
    ids = {"order_id": F.concat(F.lit("o"), "id"), "customer_id": F.concat(F.lit("c"), "id"), "customer_unique_id": persons,
           "year": F.lit(2018), "month": months}

    def table(name):
        schema = schemas.OUTPUT_TABLES[name]
        return spark.range(42).select(*[ids.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])

    def stored(name):
        return spark.read.schema(schemas.OUTPUT_TABLES[name]).parquet(f"{out}/{name}")

    files.write_partitioned(table("fact_orders"), f"{out}/fact_orders")
    for name in ("dim_customers", "fact_reviews"):
        files.overwrite_parquet(table(name), f"{out}/{name}")
    orders, customers = (spark.range(42).select(*[ids[c].alias(c) for c in columns])
                         for columns in (("order_id", "customer_id"), ("customer_id", "customer_unique_id")))
    listed = spark.createDataFrame([("p1",), ("p1",), ("nobody",), (None,)], "customer_unique_id string")

    write, calls = files.write_partitioned, []

    def stopped(new, path, *args, **kwargs):
        calls.append(path)
        write(new.limit(1), path, *args, **kwargs)
        raise OSError("stopped after the old rows were deleted")

    monkeypatch.setattr(files, "write_partitioned", stopped)
    with pytest.raises(OSError):
        erasure.erase_persons(listed, orders, customers, out)
    monkeypatch.setattr(files, "write_partitioned", write)
    assert calls and stored("dim_customers").count() == 36 and stored("fact_reviews").count() == 42

    for erased_reviews in (6, 0):
        report = {r["table_name"]: r for r in erasure.erase_persons(listed, orders, customers, out).collect()}
        assert {n: r["rows_after"] for n, r in report.items()} == dict.fromkeys(report, 36)
        assert report["fact_reviews"]["rows_erased"] == erased_reviews
    kept = {f"o{i}" for i in range(42) if i % 7 != 1}
    for name in ("fact_orders", "fact_reviews"):
        assert {r["order_id"] for r in stored(name).collect()} == kept
    assert {(r["order_id"], r["month"]) for r in stored("fact_orders").collect()} == {(o, int(o[1:]) % 3 + 1) for o in kept}


def test_compaction_changes_files_but_no_row_and_completes_after_a_stop(spark, monkeypatch):
    path = work_dir(spark, "test-compaction")
    values = {"order_id": F.concat(F.lit("o"), F.col("id") % 50), "year": F.lit(2018), "month": F.when(F.col("id") < 70, 1).otherwise(2)}
    fact = spark.range(100).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FACT_ORDERS])
    fact.where("month = 1").repartition(7).write.partitionBy("year", "month").parquet(path)
    fact.where("month = 2").coalesce(1).write.mode("append").partitionBy("year", "month").parquet(path)

    def stored():
        table = spark.read.schema(schemas.FACT_ORDERS).parquet(path)
        return sorted((r["order_id"], r["month"]) for r in table.collect()), {r["f"] for r in table.select("_metadata.file_path").toDF("f").collect()}

    rows, old_files = stored()
    write = files.write_partitioned

    def stopped(new, target, *args, **kwargs):
        write(new.limit(1), target, *args, **kwargs)
        raise OSError("stopped after the old rows were deleted")

    monkeypatch.setattr(files, "write_partitioned", stopped)
    with pytest.raises(OSError):
        compaction.compact_order_fact(spark, path, 30)
    monkeypatch.setattr(files, "write_partitioned", write)
    report = {r["month"]: (r["files_after"], r["row_count"]) for r in compaction.compact_order_fact(spark, path, 30).collect()}
    assert report == {1: (3, 70), 2: (1, 30)}
    kept, new_files = stored()
    assert kept == rows and len(new_files) == 4 and len(new_files & old_files) == 1
    compaction.compact_order_fact(spark, path, 30).collect()
    assert stored() == (rows, new_files)
