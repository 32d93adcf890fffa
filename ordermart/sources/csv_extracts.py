"""Raw CSV extracts read by header name with declared types, with a quarantine.

Every file is read as text with its header, quoted multi-line fields kept
whole and doubled quotes unescaped. Columns are then picked by header name
(extra columns ignored, missing ones null) and cast to the declared type with
``try_cast``; a non-empty value that fails its type makes the row *rejected*.
Rejected rows keep their raw text in a quarantine table. Row and rejection
counts are observed during the single quarantine write, so each file is
parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordermart import schemas


#: Columns of free text, the only ones in which quoted line breaks occur.
FREE_TEXT = frozenset({"review_comment_title", "review_comment_message"})


def has_line_breaks(schema: StructType) -> bool:
    """Whether rows of an extract may span lines; such a file is read by one task."""
    return not FREE_TEXT.isdisjoint(schema.fieldNames())


def read_text_table(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """All columns as text, by header; quoted commas and doubled quotes intact.

    With ``multi_line`` quoted line breaks are too, at the price of one task per file.
    """
    return (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


def _raw(df: DataFrame, name: str) -> Column:
    present = {c.lower(): c for c in df.columns}
    source = present.get(name.lower())
    return F.col(f"`{source}`") if source else F.lit(None).cast("string")


def typed_with_flags(raw: DataFrame, schema: StructType) -> DataFrame:
    """Declared columns by header name plus ``_rejected`` and ``_raw`` (the row as JSON text)."""
    cols, failures = [], []
    for field in schema.fields:
        text = _raw(raw, field.name)
        if isinstance(field.dataType, StringType):
            cols.append(text.alias(field.name))
            continue
        value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
        failures.append(text.isNotNull() & (text != F.lit("")) & value.isNull())
    rejected = F.lit(False)
    for f in failures:
        rejected = rejected | f
    raw_json = F.to_json(F.struct(*[_raw(raw, f.name).alias(f.name) for f in schema.fields]))
    return raw.select(*cols, rejected.alias("_rejected"), raw_json.alias("_raw"))


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The typed extract (rejected values become null; the row is kept)."""
    return typed_with_flags(read_text_table(spark, path, has_line_breaks(schema)), schema).drop("_rejected", "_raw")


def load_extracts(spark: SparkSession, csv_root: str, quarantine_path: str) -> DataFrame:
    """Read the eight extracts (``<csv_root>/<member name>``), write rejected rows to
    ``quarantine_path`` (partitioned by table) and return per-table row counts."""
    observations, rejected_parts = {}, []
    for _name, (table, member, schema) in schemas.RAW_INPUTS.items():
        flagged = typed_with_flags(read_text_table(spark, f"{csv_root.rstrip('/')}/{member}", has_line_breaks(schema)), schema)
        obs = Observation(f"extract_{table}")
        observed = flagged.observe(obs, F.count(F.lit(1)).alias("rows"),
                                   F.count_if("_rejected").alias("rejected"))
        observations[table] = obs
        rejected_parts.append(observed.where("_rejected").select(F.lit(table).alias("table_name"),
                                                                 F.col("_raw").alias("raw_row")))
    quarantine = rejected_parts[0]
    for part in rejected_parts[1:]:
        quarantine = quarantine.unionByName(part)
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    rows = [(t, int(o.get["rows"]), int(o.get["rejected"])) for t, o in observations.items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_rejected bigint")


def read_landed_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight typed extracts from one folder of CSV files (for example the
    landing folder of one snapshot archive), keyed by logical name."""
    return {name: read_extract(spark, f"{folder.rstrip('/')}/{member}", schema)
            for name, (_table, member, schema) in schemas.RAW_INPUTS.items()}
