"""Write pages as WARC archives without repeated payloads, and read them back.

Only the headers of equal payloads meet: they are grouped by payload digest, and
all but the first page of a group become revisit records that refer to its
response record. Archives are written by Spark's text writer, whose separator is
the blank lines that end a WARC record, so they can lie in any store and survive
lost executors like every other table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import ship_package
from ordermart.sinks.files import materialize

END = "\r\n\r\n"
#: A revisit record has headers of its own; below this size it would save nothing.
LEAST_PAYLOAD = 100
#: Gzip files are read by one task each, so their size is bounded.
RECORDS_PER_FILE = 20_000
#: Bits in a page of the filter of repeated payloads (the size of Spark's bitmaps), and its pages.
PAGE_BITS, FILTER_PAGES = 1 << 15, 1 << 12
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _filter_place(digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(FILTER_PAGES * PAGE_BITS))


def _digest_filter(digests: DataFrame) -> DataFrame:
    """Bit filter of all ``digest`` values: one row per filled ``page``, 16 MB in all however many digests there are."""
    return (digests.select(_filter_place(F.col("digest")).alias("place"))
            .groupBy(F.expr(f"place div {PAGE_BITS}").alias("page"))
            .agg(F.bitmap_construct_agg(F.col("place") % PAGE_BITS).alias("bits")))


def _mark_repeated(pages: DataFrame, digests: DataFrame) -> DataFrame:
    """Add ``repeated`` to ``pages``: false only if their ``digest`` is surely not among ``digests``."""
    place = _filter_place(F.col("digest"))
    bit = (place % PAGE_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (pages.withColumn("page", F.floor(place / PAGE_BITS))
            .join(F.broadcast(_digest_filter(digests)), "page", "left")
            .withColumn("repeated", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("page", "bits"))


def plan_records(pages: DataFrame, least_payload: int = LEAST_PAYLOAD) -> DataFrame:
    """Add ``payload``, ``digest``, ``size`` and ``original_id`` to ``page_id`` and ``url``.

    ``original_id`` is null for response records. Among equal payloads of
    ``least_payload`` bytes or more the page with the smallest id is the
    response (all rows with that id are); a page without id is never preferred.
    Null html is an empty payload. Only payloads that a filter of fixed size
    takes for repeated ones meet the list of these; all others stay where they are.
    """
    payload = F.coalesce("html", F.lit(""))
    repeated = (pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
                .where(F.col("size") >= least_payload).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1"))
    repeated = materialize(repeated.select("digest", "first_id"), "repeated-payloads")
    marked = _mark_repeated(pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                                         F.octet_length(payload).cast("long").alias("size")), repeated)
    columns = ["page_id", "url", "payload", "digest", "size"]
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return (marked.where("repeated").join(repeated, "digest", "left").select(*columns, original.alias("original_id"))
            .unionByName(marked.where("NOT repeated").select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("original_id"))))


def _record_id(page_id, digest):
    """A name-based id, the same for a page and payload in every run."""
    code = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    parts = [F.substring(code, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime | None = None,
                   least_payload: int = LEAST_PAYLOAD) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into a new folder.

    White space in an address is percent-encoded, since it would end the header.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = plan_records(pages, least_payload)
    revisit = F.col("original_id").isNotNull()

    def line(name, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    length = F.octet_length(http) + F.octet_length(body)
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("original_id"), F.col("digest")))),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), length.cast("string"), F.lit(END), http, body)
    (records.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and content block of each record in a stream.

    The stream comes cut at ``END``. Only the length in its header says where a
    record ends, so payloads may hold blank lines.
    """
    end, data, headers, start, need = END.encode(), bytearray(), None, 0, 0
    for piece in pieces:
        data += piece + end
        while True:
            if headers is None:
                start = len(data) - len(data.lstrip(b"\r\n"))
                stop = data.find(end, start)
                if stop < 0:
                    break
                lines = bytes(data[start:stop]).decode("utf-8", "replace").split("\r\n")[1:]
                headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
                start, need = stop + len(end), int(headers["content-length"])
            if len(data) < start + need:
                break
            yield headers, bytes(data[start:start + need])
            del data[:start + need]
            headers = None


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """All records of a folder of gzipped WARC files.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to``
    (a record id), ``stored_digest`` from the header, and ``payload_bytes`` and
    ``payload_digest`` of what was read (null for revisits, which hold no
    payload), and with ``with_payload`` the ``payload`` itself.
    """
    ship_package(spark)
    fields = [("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("page_id", pa.int64()),
              ("refers_to", pa.string()), ("stored_digest", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("payload", pa.binary())]

    def parse(batches):
        rows, held = [], 0
        for h, block in split_records(piece.as_py() for batch in batches for piece in batch.column(0)):
            response = h["warc-type"] == "response"
            payload = block.partition(END.encode())[2] if response else None
            rows.append((h["warc-record-id"], h["warc-type"], h.get("warc-target-uri"),
                         int(h["page-id"]) if "page-id" in h else None, h.get("warc-refers-to"),
                         h.get("warc-payload-digest", "").removeprefix("sha256:"), len(payload) if response else None,
                         hashlib.sha256(payload).hexdigest() if response else None, payload if with_payload else None))
            held += len(block) if with_payload else 0
            if len(rows) >= 5000 or held > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])

    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    records = pieces.mapInArrow(parse, "record_id string, record_type string, url string, page_id long, refers_to string, "
                                       "stored_digest string, payload_bytes long, payload_digest string, payload binary")
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the size, digest, payload (if read) and page id of the response it refers to.

    ``records`` should be a stored table. Adds ``original_page_id``, null for
    responses. Responses that share a record id are the same page and payload.
    """
    held = [c for c in ("payload_bytes", "payload_digest", "payload") if c in records.columns]
    originals = (records.where("record_type = 'response'").dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("original"), F.col("page_id").alias("original_page_id"),
                         *[F.col(c).alias(f"original_{c}") for c in held]))
    originals = materialize(originals, "responses")
    joined = records.join(originals, F.col("refers_to") == F.col("original"), "left")
    return joined.select(*[F.coalesce(c, f"original_{c}").alias(c) if c in held else F.col(c) for c in records.columns],
                         "original_page_id")
