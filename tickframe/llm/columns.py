"""Column expressions and small DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import Materializer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STASH_PREFIX = "_stowed_"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of half-open spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def document_key() -> Column:
    """Hash ``doc_id`` and ``text``. Together with the id, the hash distinguishes documents with duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), null_to_empty("text"))


def document_identity() -> dict[str, Column]:
    """Return non-null join keys that identify a document, for joining results back to the input rows."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "key": document_key(),
    }


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and give all input columns temporary names to avoid name collisions."""
    stashed_names = [f"{_STASH_PREFIX}{index}" for index in range(len(rows.columns))]
    return rows.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_columns(
    result_df: DataFrame, rows: DataFrame, *output_cols: str
) -> DataFrame:
    """Restore the columns stashed from ``rows`` and append ``output_cols``, which replace inputs of the same name."""
    outputs = {name.lower(): name for name in output_cols}
    renames = {
        outputs.get(name.lower(), f"{_STASH_PREFIX}{index}"): name
        for index, name in enumerate(rows.columns)
    }
    renames |= {name: name for name in output_cols}
    return result_df.select(*renames).toDF(*renames.values())


def exclusive_prefix_sum(
    value_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    materialize: Materializer,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``value_col`` over the preceding rows of a group of any size.

    Rows are range-partitioned evenly, and only one subtotal per range is combined across each group. The ``group_by``
    columns must not contain nulls.
    """
    ranged_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]
    totals_df = ranged_df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *keys, exclusive_prefix_sum("_total", group_by, ["_range"]).alias("_base")
    )
    summed_df = ranged_df.withColumn(
        "before", exclusive_prefix_sum(value_col, keys, order_by)
    ).join(offsets_df, keys)
    return summed_df.select(
        *rows.columns, (F.col("before") + F.col("_base")).alias("before")
    )
