"""Structured Streaming plumbing shared by the incremental jobs.

Sources are tables of Parquet files read with ``readStream``; a new file of a
table is new input. Sinks are ``foreachBatch`` writers that put each micro-batch
into its own folder ``BATCH_ID=<id>`` under a log root, overwriting that folder when
a batch is replayed. Spark commits a batch id in the checkpoint only after the
sink returns, and replays the same id with the same input after a failure, so a
stopped query resumes from its last committed batch and a replayed batch replaces
its own output instead of adding to it: every row is applied exactly once.

Two kinds of log are written:

* update logs of a streaming aggregation in ``update`` mode: each batch holds the
  new value of every key it changed, and the current value of a key is the one of
  its greatest batch id (``latest_per_key``);
* landing logs of raw input rows: each batch holds the rows that arrived in it,
  and the log read whole is every row seen, each once.

What still matters in a log is merged every few batches, so the cost of a read follows
the current state and not the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "BATCH_ID"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """The table ``<name>.parquet`` of a folder, with any ``<name>-*.parquet`` beside it, as a stream.

    Each is a file or, as Spark writes tables, a folder of files, which may be partitioned by columns.
    The schema is taken from the files already there unless given. Files added
    later, under the same names or in these folders, are picked up as new input.
    """
    path = f"{folder}/{{{name}.parquet,{name}-*.parquet}}"
    if schema is None:
        schema = spark.read.option("basePath", folder).parquet(path).schema
    # Without a base path, the columns by which a table is partitioned would be null in a stream.
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


class BatchLog:
    """The output of a stream: one folder ``BATCH_ID=<id>`` per micro-batch under ``root``.

    Every ``merge_every`` batches, ``merge`` reduces all rows so far to those that later reads still need, in a
    folder ``BATCH_ID=<id>`` under ``<root>_merged``; a read takes the newest of these and the batches after it.
    A merged folder counts only once a later batch exists, and is written before that, so a read never meets an
    unfinished one. Earlier folders stay as they are.
    """

    merge_every = 20

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.merge = spark, root, merge

    def _batches(self, root: str) -> list[int]:
        """The batch ids under ``root``; only folder names are listed, not their files."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(root)
        files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(n.removeprefix(f"{BATCH_COL}=")) for n in names if n.startswith(f"{BATCH_COL}="))

    def _read(self, before: int | None = None) -> DataFrame | None:
        """The rows that still matter, with their ``BATCH_ID``, of all batches or of those ``before`` one; none without any."""
        batches = [i for i in self._batches(self.root) if before is None or i < before]
        if not batches:
            return None
        merged = max((i for i in self._batches(f"{self.root}_merged") if i < batches[-1]), default=-1)
        of = lambda root, ids: self.spark.read.option("basePath", root).parquet(*[f"{root}/{BATCH_COL}={i}" for i in ids])
        rows = of(self.root, [i for i in batches if i > merged])
        return rows if merged < 0 else of(f"{self.root}_merged", [merged]).unionByName(rows)

    def read(self, schema=None) -> DataFrame:
        """The rows that still matter, each with a ``BATCH_ID``; an empty frame of ``schema`` when no batch was written."""
        rows = self._read()
        if rows is None:
            return self.spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(0))
        return rows

    def writer(self, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that stores each micro-batch, as ``prepare`` makes it."""

        def write(batch: DataFrame, batch_id: int) -> None:
            # Earlier batches don't change any more. Once this one has a folder, as in a replay, they are merged.
            if batch_id % self.merge_every == 0 and batch_id not in self._batches(self.root):
                if (rows := self._read(batch_id)) is not None:
                    self.merge(rows).drop(BATCH_COL).write.mode("overwrite").parquet(f"{self.root}_merged/{BATCH_COL}={batch_id - 1}")
            prepare(batch).write.mode("overwrite").parquet(f"{self.root}/{BATCH_COL}={batch_id}")

        return write


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                        name: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source sets, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch and
    processes only input that arrived since.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_per_key(log: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Current value of each key of an update log: the row of its greatest batch id.

    Written as an aggregate of ``max(struct(batch id, values))``, which combines
    map-side, so a key updated in many batches never moves whole.
    """
    best = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in value_cols])).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in value_cols])
