"""Partition a corpus into small blocks and compute corpus-wide counts of keys extracted from each block's texts.

The texts are shuffled once. Later passes of the same query reuse that shuffle and cogroup it with a side input keyed
by block. A block's content and order depend only on the data, so a failed task can safely be retried.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import mark_run_starts, dense_ranks, numbers, concat_ranges
from tickframe.llm.columns import document_key, null_to_empty
from tickframe.llm.texts import Texts

BLOCK_BYTES = 2 * 2**20
OFFSET_BITS = 32
OFFSET_MASK = 2**OFFSET_BITS - 1

_ROW_OVERHEAD_BYTES = 64
_INT64_MAX = np.iinfo(np.int64).max

# Record dtypes for count requests and responses, keyed by whether first occurrences are tracked.
_REQUEST_DTYPES = {
    False: np.dtype([("key", "<u4"), ("count", "<u4")]),
    True: np.dtype(
        [("key", "<u8"), ("count", "<u4"), ("rank", "<i8"), ("offset", "<u4")]
    ),
}
_RESPONSE_DTYPES = {
    False: np.dtype([("slot", "<u4"), ("count", "<i8")]),
    True: np.dtype(
        [("slot", "<u4"), ("count", "<i8"), ("rank", "<i8"), ("address", "<i8")]
    ),
}


def _sort_and_deduplicate(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Sort and deduplicate documents by (id, key), with null ids last."""
    ranks = numbers(rows["doc_id"].fill_null(_INT64_MAX))
    keys = numbers(rows["key"])
    order = np.lexsort((keys, ranks))
    return rows.take(order[mark_run_starts(ranks[order], keys[order])])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_sort_and_deduplicate, batches)


class Block:
    """The documents of one block, in corpus order.

    An address is ``base`` plus an offset into the block. Blocks are range-partitioned by document key, so
    (document rank, address) totally orders all positions in the corpus, regardless of the number of blocks.
    """

    def __init__(self, rows: pa.Table):
        rows = _sort_and_deduplicate(rows)
        self.number = rows["block"][0].as_py()
        self.base = self.number << OFFSET_BITS
        self.ids = rows["doc_id"].combine_chunks()
        self.keys = numbers(rows["key"])
        self.ranks = numbers(self.ids.fill_null(_INT64_MAX))
        self.texts = Texts(rows["text"])


class KeyOccurrences(NamedTuple):
    """Occurrences of uniformly hashed 64-bit keys in a block, in corpus order, with optional positions."""

    keys: np.ndarray
    ranks: np.ndarray | None = None
    offsets: np.ndarray | None = None


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize each run of records to a binary value, split into byte planes to improve shuffle compression."""
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    boundaries = [*starts.tolist(), len(records)]
    return pa.array(
        [planes[:, start:end].tobytes() for start, end in pairwise(boundaries)],
        pa.binary(),
    )


def unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    runs = [
        np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1)
        for value in [b"", *column.to_pylist()]
    ]
    return np.frombuffer(np.hstack(runs).T.tobytes(), dtype)


class OccurrenceCounts:
    """Results of the ``Blocks.census`` pass called ``name``, mapped back to each of a block's ``occurrences``."""

    def __init__(self, name: str, occurrences: KeyOccurrences, side_input: pa.Table):
        dtype = _RESPONSE_DTYPES[occurrences.ranks is not None]
        self._answers = unpack_records(
            side_input["answers"].filter(pc.equal(side_input["census"], name)), dtype
        )
        self._slots = dense_ranks(occurrences.keys)[0]

    def _spread(self, field: str, default: int) -> np.ndarray:
        values_by_slot = np.full(len(self._slots), default)
        values_by_slot[self._answers["slot"]] = self._answers[field]
        return values_by_slot[self._slots]

    def counts(self) -> np.ndarray:
        """Return the corpus-wide count of each key."""
        return self._spread("count", 1)

    def firsts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document rank and address of each key's first occurrence, or -1 for keys that occur only once."""
        return self._spread("rank", -1), self._spread("address", -1)


def _questions(block: Block, occurrences: KeyOccurrences, num_buckets: int) -> pa.Table:
    """Pre-aggregate a block's key counts and pack them into one request row per key-range bucket."""
    order = np.argsort(occurrences.keys)
    group_starts = np.flatnonzero(mark_run_starts(occurrences.keys[order]))
    first = np.minimum.reduceat(order, group_starts)
    keys = occurrences.keys[first]
    records = np.empty(len(first), _REQUEST_DTYPES[occurrences.ranks is not None])
    records["key"], records["count"] = keys, np.diff(group_starts, append=len(order))
    if occurrences.ranks is not None:
        records["rank"], records["offset"] = (
            occurrences.ranks[first],
            occurrences.offsets[first],
        )
    bucket = ((keys >> np.uint64(32)).view(np.int64) * num_buckets) >> 32
    slots = np.flatnonzero(mark_run_starts(bucket))
    return pa.table(
        {
            "bucket": bucket[slots],
            "first_slot": block.base + slots,
            "questions": pack_records(records, slots),
        }
    )


def _answers(rows: pa.Table, located: bool) -> pa.Table:
    """Sum a bucket's key counts across all blocks and return per-block responses for keys that occur more than once."""
    requests = unpack_records(rows["questions"], _REQUEST_DTYPES[located])
    group_ids = dense_ranks(np.ascontiguousarray(requests["key"]))[0]
    totals = np.bincount(group_ids, requests["count"]).astype(np.int64)[group_ids]
    duplicates = np.flatnonzero(totals > 1)
    lengths = numbers(pc.binary_length(rows["questions"])) // requests.itemsize
    block_ids, slots = np.divmod(
        concat_ranges(numbers(rows["first_slot"]), lengths)[duplicates], 2**OFFSET_BITS
    )
    responses = np.empty(len(duplicates), _RESPONSE_DTYPES[located])
    responses["slot"], responses["count"] = slots, totals[duplicates]
    if located:
        group_ids = group_ids[duplicates]
        ranks = requests["rank"][duplicates]
        addresses = (block_ids << OFFSET_BITS) + requests["offset"][duplicates]
        order = np.lexsort((addresses, ranks, group_ids))
        first_per_group = order[mark_run_starts(group_ids[order])]
        first = first_per_group[np.searchsorted(group_ids[first_per_group], group_ids)]
        responses["rank"], responses["address"] = ranks[first], addresses[first]
    block_starts = np.flatnonzero(mark_run_starts(block_ids))
    return pa.table(
        {
            "block": block_ids[block_starts],
            "answers": pack_records(responses, block_starts),
        }
    )


class Blocks:
    """The ``doc_id`` and ``text`` of all documents, partitioned into blocks of about ``block_bytes``.

    Duplicate texts are distributed evenly. Rows with the same id and text count as one document and are
    deduplicated within each batch before the shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        text = null_to_empty("text").cast("binary")
        rows = docs.select(F.col("doc_id").cast("long"), document_key(), text).toDF(
            "doc_id", "key", "text"
        )
        total_bytes = (
            rows.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        self.count = total_bytes // block_bytes + 1
        block_id = F.shiftright((F.shiftright("key", 32) + 2**31) * self.count, 32)
        rows = rows.mapInArrow(
            _deduplicate_batches, "doc_id long, key long, text binary"
        )
        self._rows = rows.withColumn("block", block_id).repartition("block")

    def apply(
        self,
        func: Callable[[Block, pa.Table | None], pa.Table],
        schema: str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and its rows of ``side_df``, cogrouped on the ``block`` column."""
        blocks = self._rows.groupBy("block")
        if side_df is None:
            return blocks.applyInArrow(lambda rows: func(Block(rows), None), schema)
        return blocks.cogroup(side_df.groupBy("block")).applyInArrow(
            lambda rows, side: func(Block(rows), side), schema
        )

    def census(
        self,
        name: str,
        extract_keys: Callable[[Block, pa.Table | None], KeyOccurrences],
        side_df: DataFrame | None = None,
        located: bool = True,
    ) -> DataFrame:
        """Count the keys from ``extract_keys`` across the corpus and return a side input for ``OccurrenceCounts``.

        Each block sends one request per distinct key. If ``located`` is true, ``extract_keys`` must provide positions
        and first occurrences are also returned. Otherwise keys are truncated to 32 bits for the shuffle and about one
        in 10,000 collides with another: counts may then be too high, but are consistent across a key's occurrences.
        """
        num_buckets = self.count
        schema = "bucket long, first_slot long, questions binary"
        requests = self.apply(
            lambda block, side: _questions(
                block, extract_keys(block, side), num_buckets
            ),
            schema,
            side_df,
        )
        response_schema = "block long, answers binary"
        responses = requests.groupBy("bucket").applyInArrow(
            lambda rows: _answers(rows, located), response_schema
        )
        return responses.withColumn("census", F.lit(name))
