"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and runtime re-planning.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def ship_package() -> None:
    """Send this package's Python functions to executors by value, so pandas
    UDFs and state functions run without installing the package there."""
    from pyspark import cloudpickle

    import tidewater

    cloudpickle.register_pickle_by_value(tidewater)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (all are session-level)."""
    ship_package()
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "tidewater", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int, most: int = 500_000) -> Iterator[None]:
    """What runs inside shuffles its ``rows`` narrow rows to tasks of about ``most`` each,
    so the memory a task needs for sorting stays the same when the input grows.

    The session's own number of shuffle partitions is the least.  Jobs must start
    inside, since Spark plans a shuffle when its job starts."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(least, -(-rows // most))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    before = {key: spark.conf.get(key, None) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  On a cluster that setting must name a
    shared file system.  Only a local-mode session without it gets a fresh
    private folder, since its executors share the driver's disk.
    """
    configure(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_lineage"))
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table under the storage root."""
    return os.path.join(storage_root(spark), "tables", name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_tag(root: str) -> str:
    """A short stable tag of an input folder, so state kept for one input is
    never resumed against another."""
    import hashlib

    return hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
