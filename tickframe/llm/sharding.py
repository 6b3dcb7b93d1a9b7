"""Resharding with minimal data movement: a minimum-cost flow plans the transfers, and Spark executes them."""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.columns import (
    document_key,
    null_to_empty,
    stash_columns,
    exclusive_prefix_sum,
    restore_columns,
)
from tickframe.llm.flow import FlowNetwork
from tickframe.sources.files import NO_CHECKSUM_OPTIONS
from tickframe.sources.workspace import Workspace

ROW_OVERHEAD = 16
UNASSIGNED = -1
MAX_SHARDS = 1_000_000


class Transfer(NamedTuple):
    """Assigns bytes ``start`` to ``end`` of ``old_shard`` to the new ``shard``, which may be the same shard."""

    old_shard: int
    start: int
    end: int
    shard: int


class ReshardResult(NamedTuple):
    """All ``rows`` with their new shard assignments, the transfer plan, and the shards whose old files are obsolete."""

    rows: DataFrame
    transfers: list[Transfer]
    affected: set[int]


def plan_transfers(
    shard_sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan the transfers that fit the old ``shard_sizes`` into ``capacities`` while moving the fewest bytes.

    Keeping the same shard number is free, and moving costs one per byte. All moves go through a single hub node, which
    keeps the network size linear in the number of shards.
    """
    if sum(shard_sizes.values()) > sum(capacities):
        raise ValueError(
            f"{sum(shard_sizes.values())} bytes do not fit into a capacity of {sum(capacities)}"
        )
    network = FlowNetwork()
    outgoing_arcs = {}
    incoming_arcs = {}
    for old, size in sorted(shard_sizes.items()):
        network.add("source", ("old", old), size)
        network.add(("old", old), ("new", old), size)
        outgoing_arcs[old] = network.add(("old", old), "hub", size, cost=1)
    # The solver breaks cost ties by filling earlier arcs first. Add the emptiest shards first so that few are rewritten.
    for new in sorted(
        range(len(capacities)),
        key=lambda shard: shard_sizes.get(shard, 0) - capacities[shard],
    ):
        incoming_arcs[new] = network.add("hub", ("new", new), capacities[new])
        network.add(("new", new), "sink", capacities[new])
    network.solve("source", "sink")

    transfers = []
    receivers = deque((new, arc.flow) for new, arc in incoming_arcs.items() if arc.flow)
    for old, arc in outgoing_arcs.items():
        if start := shard_sizes[old] - arc.flow:
            transfers.append(Transfer(old, 0, start, old))
        while start < shard_sizes[old]:
            new, demand = receivers.popleft()
            num_bytes = min(demand, shard_sizes[old] - start)
            transfers.append(Transfer(old, start, start + num_bytes, new))
            start += num_bytes
            if num_bytes < demand:
                receivers.appendleft((new, demand - num_bytes))
    return transfers


def _collect_shard_rows(df: DataFrame) -> list:
    rows = df.limit(MAX_SHARDS + 1).collect()
    if len(rows) > MAX_SHARDS:
        raise ValueError(f"a layout may have at most {MAX_SHARDS} shards")
    return rows


def _create_plan_dataframe(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Create a DataFrame of integer plan data. Its size is known, so Spark broadcasts it only when it is small."""
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, list(column_names)))


def with_file_numbers(docs: DataFrame) -> DataFrame:
    """Add ``old_shard``: the index of each row's input file in name order, or 0 if the row has no input file."""
    stashed = stash_columns(docs, file=F.input_file_name())
    files = sorted(
        name for (name,) in _collect_shard_rows(stashed.select("file").distinct())
    )
    file_lookup = pa.table(
        {
            "file": pa.array(files, pa.string()),
            "old_shard": pa.array(range(len(files)), pa.int32()),
        }
    )
    return restore_columns(
        stashed.join(docs.sparkSession.createDataFrame(file_lookup), "file"),
        docs,
        "old_shard",
    )


def _placed(
    df: DataFrame,
    shard_sizes: Mapping[int, int],
    transfers: Sequence[Transfer],
    block_bytes: int,
) -> DataFrame:
    """Add ``shard`` and ``slot``. Rows are numbered per block, so a large shard is never processed by a single task."""
    spark = df.sparkSession
    block_cols = ["old_shard", "block"]
    pin = Workspace(spark).pin
    block_counts = _create_plan_dataframe(
        spark,
        [(old, size // block_bytes + 1) for old, size in shard_sizes.items()],
        "old_shard",
        "blocks",
    )
    df = df.join(block_counts, "old_shard").withColumn("block", F.pmod("key", "blocks"))

    block_ranges = df.groupBy(*block_cols).agg(F.sum("size").alias("bytes"))
    block_ranges = block_ranges.withColumn(
        "base", exclusive_prefix_sum("bytes", ["old_shard"], ["block"])
    )
    overlaps = block_ranges.join(
        _create_plan_dataframe(spark, transfers, *Transfer._fields), "old_shard"
    )
    overlaps = overlaps.filter(
        (F.col("start") < F.col("base") + F.col("bytes"))
        & (F.col("end") > F.col("base"))
    )
    split_point = F.struct(
        (F.col("end") - F.col("base")).alias("end"),
        F.col("shard").cast("int").alias("shard"),
    )
    split_points = pin(
        overlaps.groupBy(*block_cols).agg(
            F.sort_array(F.collect_list(split_point)).alias("cuts")
        )
    )

    # Assign each row to the transfer whose byte range contains the row's midpoint.
    df = df.withColumn(
        "middle",
        exclusive_prefix_sum("size", block_cols, ["doc_id", "key"])
        + F.shiftright("size", 1),
    )
    target_shard = F.filter("cuts", lambda split: split["end"] > F.col("middle"))[0][
        "shard"
    ]
    df = (
        df.join(split_points, block_cols).withColumn("shard", target_shard).drop("cuts")
    )

    row_counts = df.groupBy(*block_cols, "shard").count()
    first_slots = pin(
        row_counts.select(
            *block_cols,
            "shard",
            exclusive_prefix_sum("count", ["shard"], block_cols).alias("first_slot"),
        )
    )
    df = df.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy(*block_cols, "shard").orderBy("middle"))
        - 1,
    )
    return df.join(first_slots, [*block_cols, "shard"]).withColumn(
        "slot", F.col("first_slot") + F.col("slot")
    )


def reshard(
    docs: DataFrame,
    old_shard: Column,
    capacities: Sequence[int] | int,
    path: str,
    block_bytes: int = 32 * 2**20,
) -> ReshardResult:
    """Move documents from their ``old_shard`` into shards with the given byte ``capacities``.

    An integer ``capacities`` requests that many equal-sized shards.

    A row's ``size`` is the UTF-8 length of its ``text`` plus 16. Transfers are contiguous byte ranges of an old shard
    and never split a row, so a shard deviates from its planned size by at most half a row at each end of a transfer.
    Shards that gain or lose bytes are written to ``path/shard=N``, which must not exist yet; other shards and all old
    files are left unchanged. Every row gets ``size``, ``old_shard``, ``shard`` and a consecutive, zero-based ``slot``,
    overwriting any input columns with these names.

    Null text counts as zero bytes. Rows with a null old shard are treated as being in shard -1, so they all move. Null
    ids are allowed, duplicate rows each get their own slot, and empty input produces no rows and no files.
    """
    spark = docs.sparkSession
    stashed = stash_columns(
        docs,
        doc_id=F.col("doc_id"),
        key=document_key(),
        size=F.octet_length(null_to_empty("text")).cast("long") + ROW_OVERHEAD,
        old_shard=F.coalesce(old_shard.cast("long"), F.lit(UNASSIGNED)),
    )
    shard_sizes = dict(
        _collect_shard_rows(stashed.groupBy("old_shard").agg(F.sum("size")))
    )
    if isinstance(capacities, int):
        capacities = [math.ceil(sum(shard_sizes.values()) / capacities)] * capacities
    transfers = plan_transfers(shard_sizes, capacities)
    affected = {
        shard for old, _, _, new in transfers if old != new for shard in (old, new)
    }

    def assign_shards(old_shards: set[int]) -> DataFrame:
        selected_sizes = {
            old: size for old, size in shard_sizes.items() if old in old_shards
        }
        return restore_columns(
            _placed(stashed, selected_sizes, transfers, block_bytes),
            docs,
            "size",
            "old_shard",
            "slot",
            "shard",
        )

    unaffected = shard_sizes.keys() - affected
    if not affected:
        return ReshardResult(assign_shards(unaffected), transfers, affected)
    affected_docs = assign_shards(affected)
    writer = affected_docs.sortWithinPartitions("shard", "slot").write.options(
        **NO_CHECKSUM_OPTIONS
    )
    writer.partitionBy("shard").parquet(path, compression="zstd")
    written_docs = spark.read.schema(affected_docs.schema).parquet(path)
    return ReshardResult(
        (
            written_docs.unionByName(assign_shards(unaffected))
            if unaffected
            else written_docs
        ),
        transfers,
        affected,
    )
