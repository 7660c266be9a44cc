"""Stream sources and restart-safe sinks.

Sinks are written from ``foreachBatch`` so a re-executed micro-batch after a
failure replaces its own output instead of adding to it: appended rows go
to a folder per batch id, keyed tables get new versions of the parts that a
batch changes, and a manifest per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import configure, path_exists, storage_root
from tidewater.sources.tables import SCHEMAS

# State kept per key lives in RocksDB so it spills to local disk instead of
# the executor heap, and is snapshotted into the checkpoint.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_settings(spark: SparkSession) -> None:
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        try:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        except Exception:
            pass


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder`` (files
    named ``<name>.parquet`` or, in a folder of its own, any ``*.parquet``)."""
    stream_settings(spark)
    schema = schema or SCHEMAS[name]
    own = os.path.join(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_exists(spark, own) and not own.endswith(".parquet"):
        df = reader.option("pathGlobFilter", "*.parquet").parquet(own)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    if name == "events":
        df = df.withColumn("ts", F.col("ts").cast(T.TimestampType()))
    return df


def stream_home(spark: SparkSession, job: str, tag: str) -> str:
    """Folder holding a stream job's checkpoint and outputs for one input."""
    return os.path.join(storage_root(spark), "streams", job, tag)


def append_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    """Write a micro-batch's rows to ``base/batch=<id>``, replacing a previous
    attempt of the same batch."""
    batch.write.mode("overwrite").parquet(os.path.join(base, f"batch={batch_id}"))


def read_appended(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base).drop("batch").select(*[f.name for f in schema.fields])


class KeyedTable:
    """A table of the latest row per key, kept in parts by key hash.

    A batch rewrites only the parts that hold its keys, in a folder of its
    own, and then writes a manifest with the folder of every part.  Readers
    follow the newest manifest.  A batch starts from the manifest before it,
    so running it again after a failure gives the same table.  ``parts`` is
    set when the table is first written; later values are ignored.
    """

    def __init__(self, spark: SparkSession, base: str, keys: list[str], parts: int = 32):
        self.spark = spark
        self.base = base
        self.keys = keys
        self.parts = parts
        self.manifests = os.path.join(base, "manifests")

    def _manifest(self, before: int | None = None) -> dict[int, str]:
        """Folder of each written part, as of the newest batch (older than ``before``)."""
        if not path_exists(self.spark, self.manifests):
            return {}
        known = self.spark.read.schema("parts int, folders map<int, string>, batch long").parquet(self.manifests)
        if before is not None:
            known = known.where(F.col("batch") < before)
        newest = known.orderBy(F.col("batch").desc()).first()
        if newest is None:
            return {}
        self.parts = newest["parts"]
        return newest["folders"]

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*sorted(folders)) if folders else None

    def current(self) -> DataFrame | None:
        return self._read(list(self._manifest().values()))

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        folders = self._manifest(before=batch_id)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        updates = updates.persist()
        changed = [r[0] for r in updates.select(part).distinct().collect()]
        old = self._read([folders[p] for p in changed if p in folders])
        merged = updates if old is None else old.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        target = os.path.join(self.base, f"v={batch_id}")
        merged.withColumn("_part", part).repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(target)
        updates.unpersist()
        folders = {**folders, **{p: os.path.join(target, f"_part={p}") for p in changed}}
        self.spark.createDataFrame([(self.parts, folders)], "parts int, folders map<int, string>").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(self.manifests, f"batch={batch_id}"))
