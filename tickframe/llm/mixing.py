"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.columns import (
    WORD_PATTERN,
    document_identity,
    null_to_empty,
    stash_columns,
    restore_columns,
    with_exclusive_prefix_sum,
)
from tickframe.operators import Materializer
from tickframe.sources.workspace import Workspace

_MIN_QUALITY = 1e-9


def _source_group_key() -> Column:
    """Return a non-null string key for ``source`` that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with the null source last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"group": _source_group_key(), "one": F.lit(1)})
    )
    ranked = with_exclusive_prefix_sum(
        sources, "one", ["one"], ["group"], Workspace(docs.sparkSession).pin
    )
    cycle_idx = (F.col("before") % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


def _allocate_targets(
    units: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    materialize: Materializer,
) -> DataFrame:
    """Allocate the word budget to sources by weight, redistributing any excess until no source exceeds its cap."""
    weights = weights.groupBy(_source_group_key().alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = units.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        sizes.join(weights, "group", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or not next_rate > words_per_weight:
            return sources.select(
                "group",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_rate


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that every ``source`` contributes its share of words.

    A budget of ``total_share`` times the corpus word count is allocated by ``weights`` (columns ``source`` and
    ``weight``), with each source capped at ``max_epochs`` times its own word count. A source first contributes full
    epochs. For the remainder, its documents are sorted by an exponential key divided by their ``quality``, and whole
    documents are selected up to the cutoff closest to the target. Keys are hashes of the document and ``seed``, so
    sampling is deterministic. The sort is distributed, so no source is sorted in a single task.

    Adds ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies), overwriting
    input columns of the same name. A null text has no words, and a null source is treated like any other. A source
    without a weight contributes nothing. A null, NaN or non-positive quality is treated as nearly zero. Duplicate
    rows all count and are sampled together. Null ids are allowed, and empty input returns an empty DataFrame.
    """
    materialize = Workspace(docs.sparkSession).pin
    identity = {"group": _source_group_key(), **document_identity()}
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    doc_stats = docs.select(*identity.values(), word_count, quality).toDF(
        *identity, "size", "quality"
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2**52
    sort_key = -F.log(uniform) / F.greatest(F.max("quality"), F.lit(_MIN_QUALITY))
    units = materialize(
        doc_stats.groupBy(*identity, "size").agg(
            F.sum("size").alias("words"), sort_key.alias("draw")
        )
    )

    ranked = with_exclusive_prefix_sum(
        units, "words", ["group"], ["draw", "id", "key"], materialize
    )
    ranked = ranked.join(
        _allocate_targets(units, weights, total_share, max_epochs, materialize), "group"
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampled = F.col("before") + F.col("words") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    counts = ranked.select(
        *identity,
        "size",
        "source_size",
        "target",
        (epochs + sampled.cast("long")).alias("copies")
    )
    mixed = (
        stash_columns(docs, **identity)
        .join(counts, list(identity))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
    return restore_columns(
        mixed, docs, "size", "source_size", "target", "copies", "taken"
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch`` column."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
