"""Appending results to tables.

Every write goes through Spark's file commit protocol: task output becomes visible
only when the job commits, so a run stopped half-way (or an executor lost mid-write)
leaves no partial batch behind, and a rerun appends a complete new batch stamped
with its own run instant. Old batches are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``, else the warehouse folder.

    Intermediate tables and checkpoints go there, never to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (d or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the session's checkpoint folder, lineage cut.

    Used where a plan reads one intermediate several times: the saved copy survives
    a lost executor, and the inputs behind it are not recomputed per read.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/riskframe/{purpose}/{uuid.uuid4().hex}"


def append_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_cols: Sequence[str] | None = None,
    table_name: str | None = None,
) -> None:
    """Append a batch to the table stored at ``path``.

    With ``table_name`` the table is also registered in the session catalog as an
    external table at that path. ``partition_cols`` lays the files out by those
    columns (null values get their own partition), so reads filtered on them
    touch only the matching folders.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if table_name:
        writer.option("path", path).saveAsTable(table_name)
    else:
        writer.save(path)


def write_outputs(
    df: DataFrame,
    targets: Mapping[str, Column | None],
    write: Callable[[DataFrame, str], None],
) -> None:
    """Compute ``df`` once, then write the full result and each filtered subset.

    ``targets`` maps a target to a predicate (None for the whole result); the
    writes commit one after the other, in the given order. The cached copy is
    released afterwards even if a write fails.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for target, predicate in targets.items():
            write(cached if predicate is None else cached.where(predicate), target)
    finally:
        cached.unpersist()
