"""Reading the raw marketplace tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in declared order and type.

    Extra columns are dropped, missing ones become typed nulls and values that
    do not fit the declared type become null instead of failing the read.
    """
    present = {name.lower(): name for name in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(source).alias(field.name))
        else:
            cols.append(F.col(source).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    """Path of one table stored as ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<table>.parquet``; conform it when a schema is given."""
    df = spark.read.parquet(table_path(root, table))
    return conform(df, schema) if schema is not None else df


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the eight raw extracts by logical name with its declared schema."""
    table, _member, schema = schemas.RAW_INPUTS[name]
    return read_table(spark, root, table, schema)


def read_raw_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eight raw extracts, keyed by logical name (orders, customers, ...)."""
    return {name: read_raw(spark, root, name) for name in schemas.RAW_INPUTS}
