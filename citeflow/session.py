"""Session settings and the shared folder that jobs write intermediate data to.

On a cluster, `spark.checkpoint.dir` names a folder every executor can reach
(HDFS, S3, ...).  Lineage cuts (`checkpoint()`), versioned result tables and
stream checkpoints all live under it.  Only a local session may fall back to a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_LOCAL_FOLDERS: dict[int, str] = {}

#: Whether a query's shuffle files are removed as soon as it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ADAPTIVE = "spark.sql.adaptive.enabled"

#: How many rows one task groups, sorts or looks up on average.
ROWS_PER_TASK = 250_000


def build_session(app_name: str = "citeflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`.  When it is unset and the session runs
    in local mode, a fresh temporary folder is taken and recorded in the
    process; on a cluster an unset setting is an error, because a
    machine-local folder would be lost with its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_FOLDERS.get(id(spark.sparkContext))
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="citeflow-")
        _LOCAL_FOLDERS[id(spark.sparkContext)] = folder
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_results(spark: SparkSession, **settings: str) -> Iterator[None]:
    """For queries that are built inside and write all their rows.

    Nothing needs the shuffle files behind the written rows any more, so they are
    removed at once: a job of many steps takes the disk space of its largest step only.
    """
    settings = {_SHUFFLE_CLEANUP: "true"} | settings
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def durable(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Materialise `df` in the shared folder and cut its lineage.

    Used where a later step reads the same rows twice and must see exactly
    the same rows both times, or to keep iterative plans short.  Survives the
    loss of executors, unlike a local checkpoint.

    With `keep_partitioning`, later joins and groupings by the key that the rows
    are partitioned by don't move them again.  Adaptive execution, which may
    change partitions while a query runs, is off for this one then.
    """
    spark = df.sparkSession
    shared_folder(spark)
    with stored_results(spark, **({_ADAPTIVE: "false"} if keep_partitioning else {})):
        return df.select("*").checkpoint(eager=True)  # a query is bound to the settings when it is built


def tasks_for(n_rows: int | None) -> int:
    """As many tasks as `n_rows` need, so that none holds more of them when the corpus grows."""
    return (n_rows or 0) // ROWS_PER_TASK + 1


class RoundState:
    """Holds the state of an iterative job between rounds.

    Every round's result is checkpointed to the shared folder, which cuts the
    lineage: a lost executor costs at most one round, and query plans stay one
    round deep.
    """

    def keep(self, df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
        return durable(df, keep_partitioning)
