"""Counters with exactly-once increments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe import folders
from cellframe.functions.keys import has_valid_key
from cellframe.operators.skew import join_unique
from cellframe.operators.versions import current_cells
from cellframe.scratch import materialize
from cellframe.sources.local import create_report_df
from cellframe.storage.table import CellTable, StepListener

_COUNTER_KEY = ["rowkey", "qualifier"]
_LEDGER_SCHEMA = "increment_id BIGINT, rowkey STRING, qualifier STRING, amount BIGINT"


class Counters:
    """Treats the cells of one column family as counters. Applied increments are recorded under ``ledger_path``."""

    def __init__(self, table: CellTable, family: str, ledger_path: str):
        self.table = table
        self.family = family
        self.ledger = ledger_path

    def current(self, range_ids: list[int] | None = None) -> DataFrame:
        return current_cells(
            self.table.versions(range_ids).filter(F.col("family") == self.family)
        ).drop("family")

    def taken(self) -> DataFrame:
        spark = self.table.spark
        if not folders.exists(spark, self.ledger):
            return create_report_df(spark, [], _LEDGER_SCHEMA)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(
            self.ledger, recursiveFileLookup=True
        )

    def add(
        self, increments: DataFrame, ts: int, on_step: StepListener | None = None
    ) -> None:
        """Add the ``amount`` of each new ``increment_id`` to the counter keyed by its ``rowkey`` and ``qualifier``.

        Each updated counter gets one new version, at ``ts`` or just after its current version, whichever is later.
        Increments are skipped if the amount, row key or qualifier is missing, or if the counter's value is not an
        integer of up to 18 digits. Ledger entries are committed with the cells, so neither an interruption nor a
        retry can double-count an increment.
        """
        valid_df = increments.filter(
            has_valid_key() & has_valid_key("qualifier") & F.col("amount").isNotNull()
        )
        deduplicated_df = valid_df.selectExpr(
            "BIGINT(increment_id)", *_COUNTER_KEY, "BIGINT(amount)"
        ).distinct()
        min_id, max_id = deduplicated_df.agg(
            F.min("increment_id"), F.max("increment_id")
        ).first()
        with self.table.change(on_step=on_step) as change:
            # IDs mostly increase between batches, so these bounds let Parquet skip older ledger files.
            applied_ids_df = (
                self.taken()
                .select("increment_id")
                .filter(F.col("increment_id").between(min_id, max_id))
            )
            new_df = deduplicated_df.join(applied_ids_df, "increment_id", "left_anti")
            with materialize(
                new_df, ranges=F.collect_set(self.table.range_of())
            ) as pending:
                if not pending.count:
                    return
                sums_df = pending.rows.groupBy(*_COUNTER_KEY).agg(
                    F.expr("sum(CAST(amount AS DECIMAL(38, 0))) AS added")
                )
                joined_df = sums_df.join(
                    self.current(pending.measures["ranges"]), _COUNTER_KEY, "left"
                )
                parsable_df = joined_df.filter(
                    F.col("value").isNull() | F.col("value").rlike(r"\A-?[0-9]{1,18}\z")
                )
                total_expr = "STRING(coalesce(CAST(value AS DECIMAL(38, 0)), 0) + added) AS value"
                with materialize(
                    parsable_df.selectExpr(
                        *_COUNTER_KEY, total_expr, f"greatest({ts:d}L, ts + 1) AS ts"
                    )
                ) as cells:
                    change.add(cells.rows.withColumn("family", F.lit(self.family)))
                    applied_df = join_unique(
                        pending.rows,
                        cells.rows.select(*_COUNTER_KEY),
                        _COUNTER_KEY,
                        "left_semi",
                        cells.size,
                    )
                    change.set_aside(applied_df, self.ledger)
