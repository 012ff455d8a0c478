"""Write a stream to a ``Output`` with exactly-once semantics.

Streaming state is stored in the output tables, so executors hold no unbounded state and there is
no need for a watermark, which would evict state at the cost of dropping late rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from riskframe.functions.times import interval_to_micros
from riskframe.sources.outputs import MergeFn, MergedTable, Output, TimeIndexedLog

BatchHandler = Callable[[DataFrame, int, str], None]


@dataclass(frozen=True, eq=False)
class Deduplicator:
    """Deduplicates rows on a bigint ``key`` across micro-batches, however late the duplicates arrive.

    Duplicates must share the same numeric ``at``, such as their event time, so a batch is compared only
    with the keys logged for its own time range. A ``late_limit`` such as '36 hours' bounds that range:
    rows that lag the maximum ``at`` of earlier batches by more than the limit are dropped.
    """

    key: str
    at: Column
    late_limit: str | None = None

    def before(self, handler: BatchHandler, output: Output) -> BatchHandler:
        """Wrap ``handler`` so it receives only unseen rows, logging each batch's keys in its commit."""
        seen_keys_log = TimeIndexedLog(output, "seen", f"{self.key} bigint, at bigint")

        def deduplicate_batch(batch_df: DataFrame, batch_no: int, folder: str) -> None:
            if self.late_limit and output.commits:
                batch_df = batch_df.filter(
                    self.at
                    >= seen_keys_log.newest() - interval_to_micros(self.late_limit)
                )
            _, min_time, max_time = seen_keys_log.append(
                folder, batch_df.select(self.key, self.at.alias("at"))
            )
            seen_keys_df = (
                seen_keys_log.between(min_time, max_time).select(self.key).distinct()
            )
            # Unlike the streaming version, batch dropDuplicates aggregates map-side, so a hot key causes no skew.
            deduplicated_df = batch_df.dropDuplicates([self.key])
            handler(
                deduplicated_df.join(seen_keys_df, self.key, "left_anti"),
                batch_no,
                folder,
            )

        return deduplicate_batch


def run(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Run the stream, calling ``handler(batch_df, batch_no, folder)`` to write one commit per micro-batch.

    By default the query processes the available data and stops. With a ``trigger_interval`` such as
    '1 minute' it keeps running. The checkpoint is stored under the output, so a new run resumes
    where the last one ended, and a batch replayed after a crash is skipped if already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no not in output.commits:
            with output.commit(batch_no) as folder:
                handler(batch_df, batch_no, folder)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{output.root}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_incremental_aggregation(
    stream_df: DataFrame,
    deduplicator: Deduplicator,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: MergeFn,
    output: Output,
    table_name: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Deduplicate and aggregate each batch, merge the result into ``table_name``, and return the table."""
    table = MergedTable(output, table_name, aggregate(stream_df).schema, merge)

    def upsert_aggregates(batch_df: DataFrame, batch_no: int, folder: str) -> None:
        table.upsert(folder, aggregate(batch_df))

    run(
        stream_df,
        output,
        deduplicator.before(upsert_aggregates, output),
        trigger_interval,
    )
    return table.read()
