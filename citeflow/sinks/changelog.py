"""A keyed table kept as an append-only log of micro-batch changes.

Batch n writes only the keys it changed, to `<root>/batch=<n>`.  The current
table is, for every key, its row from the highest batch.  A replayed batch
overwrites its own folder with the same rows and reads only lower batches,
so a restart from the stream checkpoint neither loses nor doubles anything.

Every `snapshot_every` batches the whole current table is written as that
batch's folder instead, and a marker records it; readers start from the
newest snapshot at or below the batch they read, so a read never scans
more than `snapshot_every` folders of changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
SNAPSHOT_MARK = "_snapshot_"


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], snapshot_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self) -> list[str]:
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def _snapshots(self) -> list[int]:
        return sorted(int(n[len(SNAPSHOT_MARK):]) for n in self._names() if n.startswith(SNAPSHOT_MARK))

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH}={batch_id}"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Record the changed rows of one batch (idempotent per batch id)."""
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            before = self.read(before=batch_id)
            if before is not None:
                columns = changes.columns
                changes = before.select(*columns).join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes)
            changes.write.mode("overwrite").parquet(self._batch_path(batch_id))
            fs, _ = self._fs()
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{SNAPSHOT_MARK}{batch_id}")
            fs.create(marker, True).close()
            return
        changes.write.mode("overwrite").parquet(self._batch_path(batch_id))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current table, or as it stood before batch `before`."""
        if not any(n.startswith(f"{BATCH}=") for n in self._names()):
            return None
        log = self.spark.read.option("basePath", self.root).parquet(self.root)
        if before is not None:
            log = log.where(F.col(BATCH) < before)
        snaps = [s for s in self._snapshots() if before is None or s < before]
        if snaps:
            log = log.where(F.col(BATCH) >= snaps[-1])
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        newest = log.groupBy(*self.keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_n"))
        return newest.select(*self.keys, *[F.col(f"_n.{c}").alias(c) for c in values])
