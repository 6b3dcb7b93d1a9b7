"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.columns import stash_columns, restore_columns
from tickframe.llm.decontamination import decontaminate
from tickframe.llm.jaccard_join import JaccardJoin
from tickframe.llm.mixing import explode_epochs
from tickframe.llm.quality_classifier import CoTraining
from tickframe.llm.queries import read_table, standard_mix, standard_shards
from tickframe.sources.workspace import Workspace


def _select_working_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, stashing all input columns so that an operator's output cannot overwrite them."""
    return stash_columns(docs, **{name: F.col(name) for name in names})


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the co-trained classifier flags as low quality or toxic. Null text is scored as empty text."""
    model = CoTraining().fit(docs, read_table(spark, sf_dir, "labels"))
    return restore_columns(
        model.score(
            _select_working_columns(docs, "text", "source", "lang", "n_chars")
        ).filter("kept"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on 5-word shingles).

    Null and blank texts never match and are kept. Rows with the same id and text are deduplicated.
    """
    return JaccardJoin(docs).one_per_component()


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark, and strip benchmark passages from the rest.

    ``n_chars`` is recomputed when the text changes. Null texts and duplicate rows pass through like any clean row.
    """
    scanned = decontaminate(
        _select_working_columns(docs, "text", "n_chars"),
        read_table(spark, sf_dir, "benchmark"),
    )
    n_chars = F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(
        F.col("n_chars")
    )
    cleaned = scanned.filter(~F.col("contaminated")).withColumns(
        {"text": F.col("clean_text"), "n_chars": n_chars}
    )
    return restore_columns(cleaned, docs, "text", "n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each row 0, 1 or 2 times. A null source forms its own group."""
    return restore_columns(
        explode_epochs(
            standard_mix(_select_working_columns(docs, "doc_id", "text", "source"))
        ),
        docs,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``old_shard``, ``slot`` and ``shard`` (one of 40 equal shards) to every row, keeping duplicates."""
    return standard_shards(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in scratch storage."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.pin(stage(spark, docs, sf_dir))
    return docs
