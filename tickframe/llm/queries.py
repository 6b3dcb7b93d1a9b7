"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables in that directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.chat_format import format_chats
from tickframe.llm.columns import total_span_length, null_to_empty
from tickframe.llm.decontamination import decontaminate
from tickframe.llm.jaccard_join import JaccardJoin
from tickframe.llm.mixing import assign_cyclic_weights, mix_sources
from tickframe.llm.passage_dedup import remove_repeated_passages
from tickframe.llm.quality_classifier import CoTraining
from tickframe.llm.quality_rules import SYMBOL_PATTERN, clean_lines
from tickframe.llm.sharding import reshard, with_file_numbers
from tickframe.llm.shingles import Similarity
from tickframe.llm.suffix_dedup import remove_repeated_bytes
from tickframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    generate_seed_labels,
)
from tickframe.sources.workspace import Workspace

SHARDS = 40
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def standard_shards(docs: DataFrame) -> DataFrame:
    """Reshard documents from their input files into 40 shards of equal byte size, written to scratch space."""
    path = Workspace(docs.sparkSession).folder("shards")
    return reshard(with_file_numbers(docs), F.col("old_shard"), SHARDS, path).rows


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources 3:1:2 to 150% of the corpus size. A symbol ratio of 1% halves a document's weight."""
    symbol_ratio = F.try_divide(
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)), F.length("text")
    )
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        quality=1 / (1 + 100 * symbol_ratio),
    )


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after resharding, and a checksum of its text read from the new files."""
    return standard_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte count and a hash of what remains."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL host, path, matching rule and verdict, using the tree model when no rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, fit_url_model(generate_seed_labels(pages, URL_RULES), pages)
    ).select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark 13-grams, the matched items, and whether it reaches 5%."""
    return decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the standard chat template, including the spans of the assistant messages."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and connected component at a Jaccard similarity of at least 85%."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), Similarity(words=4, percent=85)
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate passages (50+ words, 80% similar to an earlier one's) and cleaned text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_ids"),
        "passages",
        "clean_text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, and the target for its source."""
    mixed_df = standard_mix(read_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, line cleaning metrics, and whether it passes the rules."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_chars",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained classifier scores and whether it passes the quality and toxicity thresholds."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = (
        CoTraining().fit(docs, read_table(spark, data_dir, "labels")).score(docs)
    )
    return scored_df.select(
        "doc_id", "kept", "quality_score", "content_score", "page_score", "toxic_score"
    )
