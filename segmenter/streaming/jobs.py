"""Continuous jobs over export files as they land.

All of them read files with a fixed schema (no inference), keep their
progress in a checkpoint folder and write with exactly-once semantics, so a
stopped query resumes without losing or repeating rows:

* append-only outputs (:func:`start_dedup`, :func:`start_labelling`) use the
  file sink, whose commit log makes each micro-batch visible exactly once;
* running counts (:func:`start_counts`, :func:`start_quality`) are stateful
  aggregations in update mode whose changed rows are written per epoch; a
  replayed epoch overwrites its own folder, and :func:`latest_counts` keeps
  each key's row from its newest epoch. After every :data:`FOLD` epochs the rows
  of all keys are written once more, so that nobody reads older epochs.
  :func:`publish_closed_hours` publishes the hours that no line on time can
  reach any more; :func:`start_counts` does so after each micro-batch.

Deduplication state is keyed by a SHA-256 digest of ``(id, vector_text)``
rather than the text itself, so the state store holds 32 bytes per record. State
lies in RocksDB, outside the JVM's memory, unless the session names a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmenter.functions.timekeys import key_epoch_seconds
from segmenter.functions.vectors import is_usable
from segmenter.operators.nearest import CenterModel, label_points
from segmenter.plans.ingest_jobs import QUALITY_CLASSES, line_classes
from segmenter.session import numbered_folders
from segmenter.sources import lines as L

VECTOR_LINES_SCHEMA = "line STRING, day STRING, batch STRING, path_key STRING, arrived_at TIMESTAMP"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams Parquet export files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(VECTOR_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_key(id_col="id", text_col="vector_text") -> F.Column:
    """Digest identifying a record; the separator cannot occur in an id."""
    return F.sha2(F.concat_ws("\t", F.col(id_col), F.col(text_col)), 256)


def dedup_stream(lines: DataFrame) -> DataFrame:
    """Records ``(id, vector_text)`` passing the tag test, each emitted once
    over the whole stream."""
    recs = L.parse_records(lines).select("id", "vector_text")
    return recs.withColumn("_key", record_key()).dropDuplicates(["_key"]).drop("_key")


def labelled_stream(lines: DataFrame, model: CenterModel) -> DataFrame:
    """Distinct ingested records labelled with ``model``."""
    recs = dedup_stream(lines).where(L.vector_text_ok(F.col("vector_text")))
    recs = recs.withColumn("vector", L.split_vector_text(F.col("vector_text")))
    return label_points(recs, model).select("id", "vector_text", "cluster_id", "distance")


def labelled_lines(lines: DataFrame, model: CenterModel) -> DataFrame:
    """``batch, cluster_id`` of every line that counts for its hour: repeats
    count, bad lines are left out and a line arriving 24 hours or more after
    its batch began is too late. The test reads only the row itself, so the
    result does not depend on file order or micro-batch boundaries."""
    kept = L.kept_lines(lines, keep=("batch", "arrived_at"))
    on_time = kept.where(F.unix_micros("arrived_at") < close_micros())
    vec = on_time.withColumn("vector", L.split_vector_text(F.col("vector_text")))
    return label_points(vec.select("batch", "vector"), model, keep=["batch"]).select("batch", "cluster_id")


def close_micros() -> F.Column:
    """When the hour of ``batch`` closes: a day after it begins."""
    return (key_epoch_seconds(F.col("batch")) + 24 * 3600) * F.lit(1_000_000)


#: Batch of the row that holds the latest arrival seen, among the counts.
CLOCK = ""


def counted_lines_stream(lines: DataFrame, model: CenterModel) -> DataFrame:
    """Per (batch, cluster) line counts, and in the batch :data:`CLOCK` the
    latest arrival of any line read (``seen``, in microseconds)."""
    counted = labelled_lines(lines, model).select("batch", "cluster_id", F.lit(1).alias("n"), F.lit(None).cast("long").alias("at"))
    clock = lines.select(F.lit(CLOCK).alias("batch"), F.lit(-1).alias("cluster_id"), F.lit(0).alias("n"), F.unix_micros("arrived_at").alias("at"))
    return counted.union(clock).groupBy("batch", "cluster_id").agg(F.sum("n").alias("lines"), F.max("at").alias("seen"))


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The running counts written so far: ``batch, cluster_id, lines``."""
    return latest_counts(spark, output, ["batch", "cluster_id"]).where(F.col("batch") != CLOCK).select("batch", "cluster_id", "lines")


def publish_closed_hours(spark: SparkSession, output: str, published: str) -> None:
    """Writes the counts of each closed hour as a partition of ``published``.

    An hour is closed once any line has been read that arrived 24 hours or
    more after it began. Writing an
    hour again replaces its partition, so a repeat changes nothing and an hour
    whose counts still changed is put right."""
    seen = latest_counts(spark, output, ["batch", "cluster_id"]).where(F.col("batch") == CLOCK).agg(F.max("seen")).first()[0]
    closed = hourly_counts(spark, output).where(close_micros() <= F.lit(seen))
    closed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(published)


def quality_stream(lines: DataFrame) -> DataFrame:
    """Per-batch line quality counts, updated with every micro-batch."""
    classified = line_classes(lines.select("line", "batch"))
    counts = [F.count(F.lit(1)).alias("lines")] + [
        F.count(F.when(F.col("quality") == c, 1)).alias(c) for c in QUALITY_CLASSES
    ]
    return classified.groupBy("batch").agg(*counts)


#: Setting that names the state store, and the store for large state.
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: After so many epochs, the rows of all keys are written together.
FOLD = 50


def _keep_state_outside_memory(spark: SparkSession) -> None:
    """A query that already has a checkpoint keeps the store it began with."""
    if spark.sparkContext.getConf().get(STORE_SETTING) is None:
        spark.conf.set(STORE_SETTING, ROCKSDB)


def _append(df: DataFrame, output: str, checkpoint: str, available_now: bool, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    _keep_state_outside_memory(df.sparkSession)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def _epoch_writer(output: str, keys: list[str], published: str | None = None):
    def write(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{output}/epoch={epoch}")
        if (epoch + 1) % FOLD == 0:
            # A repeat of this epoch must not read what it overwrites.
            latest_counts(spark, output, keys, since_before=epoch).write.mode("overwrite").parquet(f"{output}/whole={epoch}")
        if published:
            publish_closed_hours(spark, output, published)

    return write


def _update(
    df: DataFrame, output: str, checkpoint: str, available_now: bool, keys: list[str], published: str | None = None
) -> StreamingQuery:
    _keep_state_outside_memory(df.sparkSession)
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_epoch_writer(output, keys, published))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_dedup(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _append(dedup_stream(lines), output, checkpoint, available_now)


def start_labelling(
    lines: DataFrame, model: CenterModel, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return _append(labelled_stream(lines, model), output, checkpoint, available_now)


def start_export_ingest(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes the distinct records of each export hour as text files land
    (see :func:`segmenter.sources.exports.stream_export_files`), by day and
    batch. The columns and final rows equal those of the batch ingest."""
    recs = L.kept_lines(files, keep=("day", "batch"))
    hour = F.struct("day", "batch", "id", "vector_text")
    recs = recs.withColumn("_key", F.sha2(F.to_json(hour), 256)).dropDuplicates(["_key"]).drop("_key")
    recs = recs.withColumn("vector", L.split_vector_text(F.col("vector_text")))
    return _append(recs, output, checkpoint, available_now, partition_by=("day", "batch"))


def start_counts(
    lines: DataFrame, model: CenterModel, output: str, checkpoint: str, available_now: bool = True, published: str | None = None
) -> StreamingQuery:
    """Writes running counts to ``output`` and, if ``published`` is given, each
    closed hour's counts there."""
    return _update(counted_lines_stream(lines, model), output, checkpoint, available_now, ["batch", "cluster_id"], published)


def start_quality(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _update(quality_stream(lines), output, checkpoint, available_now, ["batch"])


def latest_counts(spark: SparkSession, output: str, keys: list[str], since_before: int | None = None) -> DataFrame:
    """Current state of an update-mode output: each key's newest row, from the
    last rows of all keys (or the last from before epoch ``since_before``) and
    the epochs after them."""
    whole = [n for n in numbered_folders(spark, output, "whole") if since_before is None or n < since_before]
    start = whole[-1] if whole else -1
    later = [f"{output}/epoch={n}" for n in numbered_folders(spark, output, "epoch") if n > start]
    parts = [spark.read.option("basePath", output).parquet(*later)] if later else []
    if whole:
        parts.append(spark.read.parquet(f"{output}/whole={start}").withColumn("epoch", F.lit(start)))
    rows = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def counted_records(lines: DataFrame) -> DataFrame:
    """Usable records as they land, once for each export hour."""
    recs = L.kept_lines(lines, keep=("batch",)).withColumn("_key", F.sha2(F.concat_ws("\t", "batch", "id", "vector_text"), 256))
    recs = recs.dropDuplicates(["_key"]).select("batch", L.split_vector_text(F.col("vector_text")).alias("vector"))
    return recs.where(is_usable("vector", null_elements=False))


def center_sums(recs: DataFrame, model: CenterModel) -> DataFrame:
    """Number and vector sum of the records of each export hour and center."""
    labels = label_points(recs, model, keep=["batch", "vector"]).where("cluster_id >= 0")
    sums = [F.sum(F.col("vector")[j]).alias(f"s{j}") for j in range(model.dim)]
    return labels.groupBy("batch", "cluster_id").agg(F.count(F.lit(1)).alias("n"), *sums)


def decayed_centers(spark: SparkSession, sums: DataFrame, model: CenterModel, half_life: float = 24.0) -> DataFrame:
    """``cluster_id, weight, center`` from sums by export hour. An hour counts
    half as much for every ``half_life`` hours before the newest one. Centers
    without records, or with a zero mean, keep their saved value."""
    newest = F.lit(sums.agg(F.max("batch")).first()[0]).cast("string")
    age = (key_epoch_seconds(newest) - key_epoch_seconds(F.col("batch"))) / 3600
    weighed = sums.withColumn("_w", F.pow(F.lit(0.5), age / half_life))
    columns = [F.sum(F.col("_w") * F.col(c)).alias(c) for c in ["n", *[f"s{j}" for j in range(model.dim)]]]
    totals = weighed.groupBy("cluster_id").agg(*columns)
    mean = F.array(*[F.col(f"s{j}") / F.col("n") for j in range(model.dim)])
    saved = spark.createDataFrame(model.to_rows(), "cluster_id INT, saved ARRAY<DOUBLE>")
    moved = saved.join(totals.select("cluster_id", F.col("n").alias("weight"), mean.alias("mean")), "cluster_id", "left")
    center = F.when(F.exists("mean", lambda x: x != 0), F.col("mean")).otherwise(F.col("saved"))
    return moved.select("cluster_id", F.coalesce("weight", F.lit(0.0)).alias("weight"), center.alias("center"))


def start_moving_centers(lines: DataFrame, model: CenterModel, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps centers current while lines land.

    Each micro-batch writes the sums of its new records as an epoch of its own
    under ``output/sums`` and then the centers that follow from all epochs under
    ``output/centers``. A replayed epoch overwrites its folder, so a query that
    was stopped loses and repeats nothing. The state is one digest a record."""

    def write(recs: DataFrame, epoch: int) -> None:
        spark = recs.sparkSession
        center_sums(recs, model).write.mode("overwrite").parquet(f"{output}/sums/epoch={epoch}")
        current = moving_centers(spark, output, model)
        current.write.mode("overwrite").parquet(f"{output}/centers/epoch={epoch}")

    _keep_state_outside_memory(lines.sparkSession)
    writer = counted_records(lines).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def moving_centers(spark: SparkSession, output: str, model: CenterModel) -> DataFrame:
    """The centers that follow from all sums written so far."""
    schema = "batch STRING, cluster_id INT, n LONG, " + ", ".join(f"s{j} DOUBLE" for j in range(model.dim))
    return decayed_centers(spark, spark.read.schema(schema).parquet(f"{output}/sums/epoch=*"), model)
