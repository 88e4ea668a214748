"""Read file streams and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatsteward.sources.schemas import SCHEMAS
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import Store, Upsert, WriteOperation


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an `interval`, such as '1 minute', the stream processes all available data and stops.

    `files_per_batch` limits the micro-batch size, and therefore the rows that a hot key can send to one task.
    """

    files_per_batch: int = 256
    interval: str | None = None


AVAILABLE_NOW = Pace()

# Builds the write operations for a micro-batch, given scratch storage scoped to that batch.
BatchWrites = Callable[[DataFrame, ScratchStorage], Mapping[str, WriteOperation]]


def read_table_stream(
    spark: SparkSession, source: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Stream the Parquet files in `<source>/<table>.parquet` using the table's declared schema."""
    # A glob pattern can also match a single file, whereas a plain path would have to be a directory.
    path_glob = f"{source.rstrip('/')}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(path_glob)
    )


def publish_batches(
    stream: DataFrame,
    name: str,
    build_writes: BatchWrites,
    target: str,
    trigger_config: Pace,
) -> Store:
    """Run `stream` in update mode, commit the result of `build_writes` for each micro-batch, and return the store.

    The checkpoint is stored under `target`, so a later call resumes where this one stopped. The batch id is
    committed with the data, so a batch replayed after a crash is not published twice.
    """
    spark = stream.sparkSession
    batch_id_key = f"{name}_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, target)
        if store.notes.get(batch_id_key, -1) >= batch_id:
            # Already committed, but Spark only saves a batch's state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with ScratchStorage(spark) as scratch:
                store.commit(
                    build_writes(batch_df, scratch), **{batch_id_key: batch_id}
                )

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", f"{target.rstrip('/')}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Store(spark, target)


def upsert_stream(
    aggregate_df: DataFrame,
    table: str,
    key_columns: Sequence[str],
    target: str,
    trigger_config: Pace,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into `table`, and return that table."""
    store = publish_batches(
        aggregate_df,
        table,
        lambda batch_df, _: {table: Upsert(batch_df, key_columns)},
        target,
        trigger_config,
    )
    return published(store, table, aggregate_df)


def published(
    store: Store, table: str, template_df: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Read an output table, optionally filtered to `keys`. If absent, return no rows with `template_df`'s schema."""
    if table in store:
        return store.read(table, keys=keys)
    return create_literal_df(store.spark, [], template_df.schema.toNullable().toDDL())
