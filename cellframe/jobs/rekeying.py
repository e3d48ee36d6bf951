"""Jobs for rekeying contracts, assigning group keys and maintaining a secondary index on phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellframe.functions.keys import composite_key
from cellframe.jobs.warehouse import LOAD_TS, read_keyed_updates, read_table
from cellframe.jobs.workspace import Workspace
from cellframe.model import DEFAULT_FAMILY, WritePath
from cellframe.operators import key_graphs
from cellframe.operators.cells import to_cells
from cellframe.operators.rows import to_typed_rows
from cellframe.operators.skew import join_unique
from cellframe.plans import maintenance
from cellframe.plans.index import ValueIndex
from cellframe.scratch import materialize

GROUP_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("account_id", "group_id", "group_size")]
)


def resolve_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contract's chain of key changes to its final key, flagging chains that lead to a cycle."""
    return key_graphs.resolve_key_changes(read_table(spark, data_dir, "key_changes"))


def rekey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every stored row to its final key, merging rows that resolve to the same key."""
    target = Workspace(spark).seeded(data_dir)
    maintenance.rekey(target, read_table(spark, data_dir, "key_changes"))
    return target.current()


def linked_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by tax ID or phone, and load each group under a common row key prefix.

    Empty and all-zero values are placeholders and do not link accounts.
    """
    link_exprs = (
        f"IF({name} RLIKE '[^0]', concat('{name}=', {name}), NULL)"
        for name in ("tax_id", "phone")
    )
    links = (
        read_table(spark, data_dir, "segment_feed")
        .filter("account_id IS NOT NULL")
        .selectExpr(
            "account_id AS member", f"stack(2, {', '.join(link_exprs)}) AS link"
        )
    )
    groups = key_graphs.find_connected_components(links).withColumnRenamed(
        "member", "account_id"
    )
    keyed_groups = groups.withColumn("rowkey", composite_key("group_id", "account_id"))
    target = Workspace(spark).load(keyed_groups, path=WritePath.UPSERT)
    return to_typed_rows(target.versions(), DEFAULT_FAMILY, GROUP_SCHEMA).select(
        *GROUP_SCHEMA.names, "rowkey"
    )


def build_phone_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index on the current phone and return its entries with the contract count per phone."""
    stored_cells = read_table(spark, data_dir, "stored_cells")
    index = ValueIndex.build(
        stored_cells, Workspace(spark).name("phone_index"), DEFAULT_FAMILY, "phone"
    )
    entries = index.entries().withColumnRenamed("value", "phone")
    counts = materialize(entries.groupBy("phone").agg(F.count("*").alias("contracts")))
    return join_unique(entries, counts.rows, ["phone"], other_size=counts.size)


def maintain_phone_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updated phones, sync the phone index, and return the deleted and inserted index entries."""
    workspace = Workspace(spark)
    target = workspace.seeded(data_dir)
    index = ValueIndex.build(
        target.versions(), workspace.name("phone_index"), DEFAULT_FAMILY, "phone"
    )
    phone_cells = to_cells(
        *read_keyed_updates(spark, data_dir, "phone"), WritePath.UPSERT, LOAD_TS
    )
    return index.upsert(target, phone_cells).withColumnRenamed("value", "phone")
