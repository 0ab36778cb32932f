"""Structured Streaming jobs over arriving files.

Every job reads a folder of arriving Parquet files with a declared schema and
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off. Output is exactly once:

* scoring and labelling are stateless projections written by the file sink,
  whose commit log makes restarted batches invisible until committed;
* the model-refresh job writes each micro-batch to its own ``batch_id=N``
  folder with overwrite, so a replayed batch replaces, never duplicates;
* the merge and outlook jobs append each micro-batch to a table that keeps the
  newest row of each key (see :mod:`eventrisk.streaming.current_table`); a
  replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventrisk.functions.scoring import Model, probability
from eventrisk.operators import registry
from eventrisk.operators.relational import to_day
from eventrisk.streaming.current_table import CurrentTable


def read_arriving(spark: SparkSession, source_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model: Model,
                 keep: list[str], sink_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score every arriving row with ``model``; append ``keep``, ``model_id``, ``fire_probability``.

    The model is fixed for the run: a projection with constants, no state.
    """
    stream = read_arriving(spark, source_dir, schema, max_files_per_trigger)
    scored = stream.select(*keep, F.lit(model.id).cast("bigint").alias("model_id"),
                           probability(stream, model).alias("fire_probability"))
    return _start(scored, sink_dir, checkpoint_dir, available_now, None)


def label_stream(spark: SparkSession, source_dir: str, schema: T.StructType, fire_days: DataFrame,
                 sink_dir: str, checkpoint_dir: str, day_col: str = "alarm_date",
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Label arriving readings: ``hasfire`` 1 when the reading's day is a fire day.

    ``fire_days`` is static, one row per day (bounded by the calendar), and is
    broadcast into a stream-static left join.
    """
    days = fire_days.select(F.col(day_col).alias("_day")).filter(F.col("_day").isNotNull()).distinct() \
        .withColumn("_fire", F.lit(1))
    stream = read_arriving(spark, source_dir, schema, max_files_per_trigger)
    joined = stream.withColumn("_day", to_day("date_time")).join(F.broadcast(days), "_day", "left")
    out = joined.select("id", "date_time", "loaded_at",
                        F.coalesce(F.col("_fire"), F.lit(0)).cast("int").alias("hasfire"))
    return _start(out, sink_dir, checkpoint_dir, available_now, None)


def score_with_model_refresh(spark: SparkSession, source_dir: str, schema: T.StructType,
                             registry_dir: str, keep: list[str], sink_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Score each micro-batch with whichever registry model is newest when the batch runs.

    Models appended to the registry during the stream are used from the next
    batch on. Each batch lands in ``sink_dir/batch_id=N`` (overwritten on
    replay), so the sink holds every row exactly once.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        model = registry.fetch_latest(spark.read.parquet(registry_dir))
        if model is None:
            raise LookupError("the model registry is empty")
        scored = batch.select(*keep, F.lit(model.id).cast("bigint").alias("model_id"),
                              probability(batch, model).alias("fire_probability"))
        scored.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return _start_batches(read_arriving(spark, source_dir, schema, max_files_per_trigger), run_batch, checkpoint_dir, available_now)


def _start_batches(stream: DataFrame, run_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                   available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                 checkpoint_dir: str, key: str = "id", order_col: str = "loaded_at", merge_after: int = 16,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep a current-state table up to date from the arriving feed: the newest row of each key."""
    table = CurrentTable(spark, target_dir, schema, [key], [order_col], merge_after)
    return _start_batches(read_arriving(spark, source_dir, schema, max_files_per_trigger), table.add, checkpoint_dir, available_now)


def read_merged(spark: SparkSession, target_dir: str, schema: T.StructType, key: str = "id",
                order_col: str = "loaded_at") -> DataFrame:
    """The current-state table that :func:`merge_stream` keeps."""
    return CurrentTable(spark, target_dir, schema, [key], [order_col]).read()


OUTLOOK = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("valid_date", T.DateType()),
    T.StructField("forecast_id", T.LongType()), T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("model_id", T.LongType()), T.StructField("fire_probability", T.DoubleType())])


def outlook_table(spark: SparkSession, target_dir: str, merge_after: int = 16) -> CurrentTable:
    """Each station's outlook per day ahead: the forecast issued last, ties to the greater id."""
    return CurrentTable(spark, target_dir, OUTLOOK, ["station_id", "valid_date"], ["issued_at", "forecast_id"], merge_after)


def outlook_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model: Model, target_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int | None = None, merge_after: int = 16,
                   available_now: bool = True) -> StreamingQuery:
    """Score arriving forecasts and keep the fire outlook current; read it with :func:`outlook_table`.

    A forecast that arrives late never replaces one issued after it. One that
    cannot be scored leaves the day without a probability.
    """
    table = outlook_table(spark, target_dir, merge_after)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("station_id", "valid_date", "forecast_id", "issued_at",
                               F.lit(model.id).cast("bigint").alias("model_id"),
                               probability(batch, model).alias("fire_probability")), batch_id)

    return _start_batches(read_arriving(spark, source_dir, schema, max_files_per_trigger), run_batch, checkpoint_dir, available_now)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it has drained its input."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
