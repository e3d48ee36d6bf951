"""Build deduplicated and change data capture (CDC) feeds from a raw update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellframe.functions.keys import has_valid_key
from cellframe.operators.ordered import OrderedGroups
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize, scratch_scope
from cellframe.storage.batch_table import BatchTable
from cellframe.streaming.batches import write_batch
from cellframe.streaming.runner import catch_up

UPDATE_SCHEMA = "rowkey STRING, run_id BIGINT, update_id BIGINT, value STRING"
CHANGE_SCHEMA = (
    "rowkey STRING, update_id BIGINT, old_value STRING, value STRING, change_no BIGINT"
)


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row for each value of ``id_col``.

    Streaming ``dropDuplicates`` has no map-side reduction, so it runs twice: first per input partition, which spreads
    a heavily duplicated row across many tasks, and then globally on the one remaining row from each partition.
    """
    partial_df = (
        stream.withColumn("_task", F.spark_partition_id())
        .dropDuplicates([id_col, "_task"])
        .drop("_task")
    )
    return partial_df.dropDuplicates([id_col])


def drop_redeliveries(updates: DataFrame, id_col: str, folder: str) -> DataStreamWriter:
    """Write deduplicated updates to ``folder/destination=feed``, or ``destination=quarantine`` if the key is missing.

    No watermark is used because duplicates can arrive arbitrarily late. Read the output from ``folder`` itself, so
    that Spark lists only the files of committed batches.
    """
    destination = F.when(has_valid_key(), "feed").otherwise("quarantine")
    deduplicated_df = deduplicate_stream(updates, id_col).withColumn(
        "destination", destination
    )
    return (
        deduplicated_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", folder)
    )


def capture_changes(
    updates: DataFrame, inbox: BatchTable, changes: BatchTable, state_dir: str
) -> DataStreamWriter:
    """Emit a change event for each update that changes its key's value, ordered by run and update ID.

    The stream and ``inbox`` use :data:`UPDATE_SCHEMA`; ``changes`` uses :data:`CHANGE_SCHEMA`, with ``run_id`` as its
    batch number. Null values are treated as not supplied and ignored. A batch containing only new runs is append-only.
    Late updates to an earlier run trigger recomputation from that run onward, so the result is independent of
    micro-batch boundaries.

    Candidate changes are first computed for each run in isolation, with hot keys split into slices. Spark's state
    store holds only one summary per key and run, and each batch looks up only its own keys. The state is stored in
    ``state_dir``, which must be kept together with the query's checkpoint.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_run_id = batch_df.agg(F.min("run_id")).collect()[0][0]
        if min_run_id is None:
            return
        existing_df = inbox.read().filter(
            f"batch_id < {batch_id} AND run_id >= {min_run_id}"
        )
        observation = Observation()
        new_df = batch_df.distinct().join(existing_df, "update_id", "left_anti")
        write_batch(
            inbox,
            new_df.observe(observation, F.min("run_id").alias("first_run")),
            batch_id,
        )
        if (first_run := observation.get["first_run"]) is None:
            return

        pending = materialize(
            inbox.read().filter(f"run_id >= {first_run}").drop("batch_id")
        )
        candidates = materialize(
            _changes_within_runs(
                OrderedGroups(pending, ["rowkey", "run_id"], ["update_id"])
            )
        ).rows

        @scratch_scope()
        def publish_changes(histories: DataFrame, _: int) -> None:
            changes.write_from(
                _build_change_events(candidates, histories, first_run), first_run
            )

        # The summaries are computed inside this batch, so a separate query is needed to add them to the state store.
        writer = _histories(
            candidates, batch_id, f"{state_dir}/summaries"
        ).writeStream.outputMode("update")
        catch_up(
            candidates.sparkSession,
            writer.foreachBatch(publish_changes),
            f"{state_dir}/checkpoint",
        )

    return updates.filter("value IS NOT NULL").writeStream.foreachBatch(process_batch)


def _changes_within_runs(runs: OrderedGroups) -> DataFrame:
    """Return sequentially numbered changes per key and run. The first update in each always counts as a change."""
    changed_df = runs.scan(runs.rows, previous={"old_value": "value"}).filter(
        "NOT old_value <=> value"
    )
    numbered_df = runs.scan(changed_df, totals={"earlier": "1"})
    return numbered_df.selectExpr(
        "rowkey",
        "run_id",
        "update_id",
        "old_value",
        "value",
        "earlier + 1 AS change_no",
    )


def _histories(candidates: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Append run summaries of ``candidates`` to ``folder`` and return a stream of all ``summaries`` per updated key.

    A retried batch appends the same summaries again, which ``collect_set`` deduplicates.
    """
    agg_exprs = (
        "count(*) drafted",
        "min_by(value, change_no) opening",
        "max_by(value, change_no) closing",
    )
    runs = candidates.groupBy("rowkey", "run_id").agg(*map(F.expr, agg_exprs))
    summaries = runs.selectExpr(
        "rowkey",
        f"struct(run_id, {batch_id}L AS batch_id, drafted, opening, closing) AS run",
    )
    summaries.write.parquet(folder, mode="append")
    summary_stream = candidates.sparkSession.readStream.schema(
        summaries.schema
    ).parquet(folder)
    return summary_stream.groupBy("rowkey").agg(F.collect_set("run").alias("summaries"))


def _build_change_events(
    candidates: DataFrame, histories: DataFrame, first_run: int
) -> DataFrame:
    """Finalize candidate changes by carrying forward each key's last value and change number from earlier runs."""
    window = "OVER (PARTITION BY rowkey ORDER BY run_id, batch_id)"
    initial_states = materialize(
        histories.select("rowkey", F.inline("summaries"))
        .selectExpr("*", f"lead(run_id) {window} <=> run_id AS revised")
        .filter("NOT revised")
        .selectExpr("*", f"lag(closing) {window} AS inherited")
        .selectExpr(
            "*",
            f"sum(drafted - INT(opening <=> inherited)) {window} - drafted AS earlier",
        )
        .filter(f"run_id >= {first_run}")
        .select("rowkey", "run_id", "inherited", "earlier")
    )
    adjusted_cols = {
        "old_value": F.coalesce("old_value", "inherited"),
        "change_no": F.expr("earlier + change_no"),
    }
    joined_df = join_unique(
        candidates,
        initial_states.rows,
        ["rowkey", "run_id"],
        other_size=initial_states.size,
    )
    return joined_df.withColumns(adjusted_cols).filter("NOT old_value <=> value")
