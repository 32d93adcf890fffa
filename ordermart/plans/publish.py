"""Publish a rebuilt star schema only when it is complete.

Every run builds its tables in a folder of its own. One small file then names
the run that readers use, so they always find five tables of one run, whatever
happens to the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import refresh

PUBLISHED = "number long, run string"


def _published(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        row = spark.read.schema(PUBLISHED).json(f"{root}/published").agg(F.max(F.struct("number", "run")).alias("last")).first()
    except AnalysisException:  # nothing was ever published
        return 0, None
    return (row["last"]["number"], row["last"]["run"]) if row["last"] else (0, None)


def served_root(spark: SparkSession, root: str) -> str | None:
    """Folder of the five tables that readers use now; None if no run was ever published."""
    run = _published(spark, root)[1]
    return run and f"{root}/runs/{run}"


def refresh_and_publish(spark: SparkSession, inputs: dict[str, DataFrame], root: str, run: str) -> DataFrame:
    """Build the star schema as ``run`` and publish it if none of its tables is empty or unreadable.

    ``run`` is a new name for every run. A run that stops or fails leaves the
    published tables as they are. Returns ``table_name``, ``row_count`` (built)
    and ``published``. The folders of older runs stay: delete them once no
    reader can still use them.
    """
    built = f"{root}/runs/{run}"
    refresh.write_outputs(inputs, built)
    counts = refresh.validate_outputs(spark, built).collect()
    complete = all(r["ok"] for r in counts)
    if complete:
        number = _published(spark, root)[0] + 1
        spark.createDataFrame([(number, run)], PUBLISHED).coalesce(1).write.mode("append").json(f"{root}/published")
    return spark.createDataFrame([(r["table_name"], r["row_count"], complete) for r in counts],
                                 "table_name string, row_count long, published boolean")
