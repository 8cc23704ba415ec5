"""Result tables written by streaming queries, and how to read them back.

Without a table format that supports MERGE on the classpath, keyed results
are kept as a change log: every micro-batch writes the rows it changed into
its own `batch_id=<n>/attempt=<id>` folder. Nothing is ever deleted or
overwritten; a batch replayed after a failure writes the same rows again
under a new attempt, and since the current table is the latest version of
each key by batch id, identical replays change nothing (idempotent). A failed
attempt leaves only Spark's hidden temporary folder, which readers skip.

`compact` keeps reading fast as batches pile up: it writes the table as it
stood after some batch as a snapshot below `_snapshots/`, and readers then take
the newest snapshot and the batches after it. Older files can be archived at
any time by whoever owns the storage.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SNAPSHOTS = "_snapshots"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Streaming state, checkpoints and written tables must live on storage that
    every executor and a restarted driver can reach, so the folder comes from
    the session. Where it is unset, a folder in the SQL warehouse is used,
    which a cluster shares as well.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
        path = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(path, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(folder)

    return write


def totals_writer(path: str, keys: Sequence[str], schema: str, **derived: Column) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding each micro-batch's changes to the totals of the batches before it.

    The batch's columns besides `keys` are summed onto the stored ones; columns
    in `derived` are computed from the sums. Only keys with changes are written.
    A batch that is replayed starts from the same totals again.
    """
    changelog = changelog_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        values = [c for c in batch.columns if c not in keys]
        rows = batch.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values]).withColumn("_changed", F.lit(True))
        stored = _versions(batch.sparkSession, path, schema, before=batch_id)
        if stored is not None:
            rows = rows.unionByName(_latest(stored, keys).select(*keys, *values, F.lit(False).alias("_changed")))
        sums = rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in values], F.max("_changed").alias("_changed"))
        changelog(sums.where("_changed").drop("_changed").withColumns(derived), batch_id)

    return write


def _numbered(spark: SparkSession, pattern: str) -> dict[int, str]:
    """Paths that match `pattern`, by the batch number in their `batch_id=<n>` or `through=<n>` folder."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob) or []
    paths = [status.getPath().toString() for status in found]
    return {int(re.match(rf".*/(?:{BATCH_COLUMN}|through)=(\d+)", path)[1]): path for path in paths}


def _parts(spark: SparkSession, path: str, before: int | None = None) -> tuple[str | None, list[str]]:
    """The newest finished snapshot, and the folders of all batches after it (and `before` another)."""
    finished = _numbered(spark, f"{path}/{SNAPSHOTS}/through=*/attempt=*/_SUCCESS")
    through = max(finished, default=-1)
    later = [p for n, p in _numbered(spark, f"{path}/{BATCH_COLUMN}=*").items() if n > through and (before is None or n < before)]
    return finished[through].rpartition("/")[0] if finished else None, later


def _versions(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """Row versions with their batch, of all batches or those `before` one; None if there are none before it."""
    snapshot, later = _parts(spark, path, before)
    if before is not None and snapshot is None and not later:
        return None
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, {ATTEMPT_COLUMN} string").option("basePath", path)
    rows = log.parquet(*later or [path]).drop(ATTEMPT_COLUMN)
    if snapshot is None:
        return rows
    saved = spark.read.schema(rows.schema).parquet(snapshot)
    return rows.unionByName(saved) if later else saved


def _latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that wrote it, and that batch."""
    values = [F.col(c) for c in versions.columns if c not in keys]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v")).select(*keys, "_v.*")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current keyed table: each key's row from the latest batch that wrote it.

    With no keys the table has one row: the latest batch's.
    """
    return _latest(_versions(spark, path, schema), keys).drop(BATCH_COLUMN)


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> int | None:
    """Write a snapshot of the keyed table, and return the last batch in it (None: nothing new to cover).

    It may run beside the stream. The latest batch is left out, as it may still
    be written; a batch begins only when all before it are complete. A snapshot
    counts once Spark has marked it as finished, so a job that stops halfway
    changes nothing. Only the last snapshot and the batches after it are read.
    """
    newest = max(_numbered(spark, f"{path}/{BATCH_COLUMN}=*"), default=0)
    if not _parts(spark, path, before=newest)[1]:
        return None
    _latest(_versions(spark, path, schema, before=newest), keys).write.parquet(f"{path}/{SNAPSHOTS}/through={newest - 1}/{ATTEMPT_COLUMN}={uuid.uuid4().hex}")
    return newest - 1
