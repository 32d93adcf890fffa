"""Spark session settings and shared working folders.

Every job in the library runs on the session it is given. ``build_session``
is a convenience for scripts and tests; on a cluster the session comes from
the platform and only ``work_dir`` is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, splits skewed join partitions and
# coalesces small ones; the UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach; the library writes its
    intermediate tables and checkpoints there. Only when the setting is absent
    (a local session, as in tests) does it fall back to a fresh local folder,
    which it then registers so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ordermart/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Python UDFs and ``mapInPandas`` functions that live in this package are
    pickled by reference, so executors must be able to import it. The package
    is zipped on the driver and added with ``addPyFile``.
    """
    import os
    import zipfile

    if spark.conf.get("ordermart.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The zip only has to be readable by this driver process: addPyFile serves
    # it to every executor itself.
    archive = os.path.join(tempfile.mkdtemp(prefix="ordermart-pyfiles-"), "ordermart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("ordermart.shipped", "true")
