import hashlib
import io
import os
import tempfile
import zipfile


from compare import duck
from ordermart import schemas
from ordermart.jobs import ingest as jobs
from ordermart.sources import csv_extracts


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark, blobs):
    import datetime as dt
    rows = [(i, f"a{i}.zip", dt.datetime(2018, 1, 1 + i), b) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, "archive_id long, archive_name string, received_at timestamp, content binary")


def test_jobs_agree_with_python_zipfile(spark, odd):
    rows = duck(odd).execute("SELECT archive_id, content FROM snapshot_archives").fetchall()
    expected_listing, expected_hash = set(), {}
    for archive_id, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for info in zf.infolist():
            if not info.is_dir():
                expected_listing.add((archive_id, info.filename, info.file_size,
                                      info.filename in schemas.EXPECTED_MEMBERS))
            if info.filename in schemas.EXPECTED_MEMBERS:
                expected_hash[(archive_id, info.filename)] = hashlib.sha256(zf.read(info)).hexdigest()
    got = {tuple(r) for r in jobs.archive_member_listing(spark, odd).collect()}
    assert got == expected_listing
    landed = jobs.snapshot_ingest(spark, odd).collect()
    assert len(landed) == 8 * len(rows)
    assert {(r.archive_id, r.member_name): r.content_sha256 for r in landed if r.landed} == expected_hash


def test_csv_extract_by_header_with_quarantine(spark):
    root = tempfile.mkdtemp(prefix="ordermart-csv-")
    for _n, (table, member, schema) in schemas.RAW_INPUTS.items():
        header = ",".join(reversed(schema.fieldNames())) + ",extra_column\n"
        with open(os.path.join(root, member), "w", encoding="utf-8", newline="") as fh:
            fh.write(header)
    # made-up review rows: a quoted comment with a comma, doubled quotes and a CR-LF break,
    # and a score that is not a number
    cols = list(reversed(schemas.ORDER_REVIEWS.fieldNames())) + ["extra_column"]
    def line(values):
        return ",".join(values) + "\r\n"
    rows = [
        {"review_id": "r1", "order_id": "o1", "review_score": "5",
         "review_comment_message": '"bom, muito ""bom""\r\nchegou"', "review_creation_date": "2018-01-01"},
        {"review_id": "r2", "order_id": "o2", "review_score": "cinco", "review_comment_message": "",
         "review_creation_date": "2018-01-02"},
        {"review_id": "r3", "order_id": "o3", "review_score": "", "review_creation_date": "2018-01-03"},
    ]
    with open(os.path.join(root, "order_reviews.csv"), "a", encoding="utf-8", newline="") as fh:
        for r in rows:
            fh.write(line([r.get(c, "") for c in cols]))
    report = {r.table_name: (r.rows_read, r.rows_rejected)
              for r in csv_extracts.load_extracts(spark, root, f"{root}/_quarantine").collect()}
    assert report["order_reviews"] == (3, 1)
    assert report["shop_orders"] == (0, 0)
    typed = csv_extracts.read_extract(spark, os.path.join(root, "order_reviews.csv"), schemas.ORDER_REVIEWS)
    got = {r.review_id: (r.review_score, r.review_comment_message) for r in typed.collect()}
    assert got["r1"] == (5, 'bom, muito "bom"\r\nchegou')
    assert got["r2"][0] is None and got["r3"][0] is None
    quarantined = spark.read.parquet(f"{root}/_quarantine").collect()
    assert len(quarantined) == 1 and '"cinco"' in quarantined[0].raw_row
