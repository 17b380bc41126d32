"""Running a streaming query to the end of its input, exactly once across restarts.

Row outputs go to Spark's Parquet file sink, whose commit log makes each micro-batch
visible once even when a run is stopped and restarted from its checkpoint.  Aggregated
outputs are small (one row per hour and key) and are written whole each micro-batch in
complete mode, to a folder per batch; readers take the newest completed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from inboxlens.sources.storage import list_names, path_exists


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over ``path``: a folder of files, or a single file (its folder is
    watched with a filter on its name).  Each micro-batch takes all new files unless
    ``max_files_per_trigger`` is set."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def run_append(df: DataFrame, out: str) -> DataFrame:
    """Streams ``df`` in append mode into ``<out>/data`` until the input is exhausted and
    returns the sink's committed rows."""
    q = (
        df.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{out}/data")


def run_complete(df: DataFrame, out: str) -> DataFrame:
    """Streams an aggregate in complete mode; each micro-batch writes the whole result to
    its own folder under ``<out>/results``.  Returns the newest completed result."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/results/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    q = (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_result(df.sparkSession, out, df.schema)


def latest_result(spark: SparkSession, out: str, schema) -> DataFrame:
    done = sorted(
        n for n in list_names(spark, f"{out}/results")
        if n.startswith("batch-") and path_exists(spark, f"{out}/results/{n}/_SUCCESS")
    )
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/results/{done[-1]}")
