"""Ingest jobs over received snapshot archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sinks.files import materialize
from ordermart.sources import archives as arch
from ordermart.sources.tables import read_table
from ordermart.session import work_dir


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_archives")


def archive_member_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every readable snapshot archive, its size and whether it is expected."""
    return arch.list_members(_archives(spark, root))


def ingest_manifest(spark: SparkSession, root: str, execution_id: str = "ingest") -> DataFrame:
    """Per archive: readable, expected extracts present and missing; manifests are written too."""
    result = materialize(arch.manifest(_archives(spark, root)), "manifest")
    arch.write_manifests(result, work_dir(spark, "manifests"), execution_id)
    return result


def snapshot_ingest(spark: SparkSession, root: str, execution_id: str = "ingest") -> DataFrame:
    """Land every archive's expected members and write one manifest per archive.

    The landing table is materialized once (the copies happen exactly then)
    and read back, so the manifests and the returned rows describe the same run.
    """
    archives = _archives(spark, root)
    base = work_dir(spark, "landing")
    landed_path = f"{base}/_landed"
    arch.land_members(archives, f"{base}/raw").write.mode("overwrite").parquet(landed_path)
    landed = spark.read.schema(arch.LANDED).parquet(landed_path)
    arch.write_manifests(arch.manifests_from_landing(landed, archives, execution_id), f"{base}/_manifests",
                         execution_id)
    return landed
