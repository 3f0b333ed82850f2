"""Run-scoped incremental maintenance for micro-batch streams.

Every result of this package depends only on rows of the same run (the quote
key, the failed-corridor rule and the lumen run time are all per run).  So a
micro-batch is handled in two steps:

1. land the batch (after a cheap per-row step such as page parsing) under
   ``run_id=<run>/batch_id=<n>`` with dynamic partition overwrite;
2. recompute every run the batch touched from all rows landed for that run,
   and overwrite those runs' partitions of each output table.

Both writes replace exactly the partitions they produce, so re-running a batch
after a crash (Spark replays the same offsets) leaves the same tables, and the
stream's checkpoint makes a restart neither lose nor repeat input.  Outputs
must give every landed row of a touched run at least one output row, so a
recomputed run always replaces its old partitions (see the callers).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitscope.sources.sinks import write_partitioned

LANDED = "landed"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a file stream with a declared schema.

    A table stored as one file is streamed through a one-file glob rooted at
    its folder; a folder of files is streamed as it grows.
    """
    path = path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def of_runs(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of a run-partitioned table that belong to ``runs``, reading only those partitions.

    ``runs`` has one short id per weekly run, about fifty for each year of history, so it
    is small enough to broadcast even when a first batch brings all of it.
    """
    return table.join(F.broadcast(runs), "run_id", "left_semi")


@dataclass
class RunRecompute:
    """A ``foreachBatch`` handler that lands each batch and recomputes the runs it touches.

    ``prepare`` maps the raw batch to the rows to land (it must keep ``run_id``);
    ``recompute`` maps all landed rows of the touched runs to named outputs,
    each written under ``state_dir/<name>`` partitioned as ``partition_by[name]``.
    ``afterwards``, when given, is called with the session and the touched runs (one
    column, ``run_id``) once the outputs are written, to bring up to date what is
    built from them; like the rest it may run again for the same batch.
    """

    state_dir: str
    prepare: Callable[[DataFrame], DataFrame]
    recompute: Callable[[DataFrame], dict[str, DataFrame]]
    partition_by: dict[str, list[str]]
    afterwards: Callable[[SparkSession, DataFrame], None] | None = None

    def landed_path(self) -> str:
        return f"{self.state_dir}/{LANDED}"

    def output_path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        prepared = self.prepare(batch).withColumn("batch_id", F.lit(int(batch_id)))
        write_partitioned(prepared, self.landed_path(), ["run_id", "batch_id"])
        landed = spark.read.schema(prepared.schema).parquet(self.landed_path())
        # The ids come from the folder names of what was just landed, so ``prepare`` runs
        # once; joined back, they prune the folders of all other runs.
        runs = landed.where(F.col("batch_id") == int(batch_id)).select("run_id").distinct()
        landed = of_runs(landed, runs).drop("batch_id")
        for name, out in self.recompute(landed).items():
            write_partitioned(out, self.output_path(name), self.partition_by[name])
        if self.afterwards is not None:
            self.afterwards(spark, runs)

    def read_output(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.output_path(name))


def run_stream(source: DataFrame, handler: RunRecompute, checkpoint: str) -> None:
    """Process everything the source holds now, then stop; progress is kept in ``checkpoint``.

    Calling it again with the same checkpoint resumes after the last committed
    batch, so a scheduler can run it after every delivery of new files.
    """
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
