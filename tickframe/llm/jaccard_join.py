"""An exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

Documents with identical shingle sets form an equivalence class, and only classes are joined. A pair is a candidate if
its prefix overlap meets the lower of the two sides' required match counts; candidates are then verified on their full
sets. Shingles are 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.blocks import BLOCK_BYTES
from tickframe.llm.columns import document_identity, stash_columns, restore_columns
from tickframe.llm.prefix_index import PrefixIndex, sided
from tickframe.llm.shingles import Similarity, build_shingle_sets
from tickframe.operators.components import connected_components
from tickframe.sources.workspace import Workspace


def _document_sort_key() -> Column:
    """Return a struct that orders documents by id (nulls last), then by key."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")


class JaccardJoin:
    """Find all similar pairs in ``docs`` (``doc_id``, ``text``) and the connected components they form.

    Words are split on whitespace, with A-Z lowercased. A text shorter than the shingle size is a single shingle; a
    null or blank text is the empty set and matches nothing. Rows with the same id and text count as one document,
    different texts with the same id are separate documents, and null ids sort last. Other columns are ignored, and
    empty input produces empty output. ``block_bytes``, ``skew_threshold`` and ``tile`` affect performance only, never
    the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_bytes: int = BLOCK_BYTES,
        skew_threshold: int = 32,
        tile: int = 1024,
    ):
        self._docs = docs
        self._crowd = skew_threshold
        self._pin = Workspace(docs.sparkSession).pin
        self._sets = self._pin(
            build_shingle_sets(docs, similarity, block_bytes)
        ).withColumnRenamed("digest", "node")
        linkable = self._sets.dropna(subset="node")
        classes = linkable.join(
            linkable.groupBy("node").agg(F.min("key").alias("key")),
            ["node", "key"],
            "left_semi",
        )
        self._index = PrefixIndex(
            self._pin(classes.drop("doc_id", "key")),
            similarity.percent,
            self._pin,
            tile,
        )
        self._alone = self._index.sets.select("node", F.col("node").alias("group"))

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set)."""
        return self._labelled(self._alone).select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return one row per similar pair of classes: ``class_a``, ``class_b`` and ``jaccard``. See ``members``."""
        postings = self._index.of_shingles().withColumn("group", F.col("node"))
        pairs = self._index.verified(
            self._index.candidates(self._index.contested(postings))
        )
        representatives = self._pin(
            self._sets.groupBy("node").agg(F.min(_document_sort_key()).alias("first"))
        )
        pairs = pairs.join(sided(representatives, "a"), "node_a").join(
            sided(representatives, "b"), "node_b"
        )
        endpoints = {
            "class_a": F.least("first_a", "first_b"),
            "class_b": F.greatest("first_a", "first_b"),
        }
        return pairs.select(
            *(endpoint["doc_id"].alias(name) for name, endpoint in endpoints.items()),
            "jaccard"
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        labelled = self._labelled(self._groups())
        return labelled.select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate the input, keeping the first document of each component with all its columns."""
        identity = document_identity()
        labelled = self._labelled(self._groups())
        representatives = labelled.filter(F.col("key") == F.col("first.key")).select(
            identity["id"].alias("id"), "key"
        )
        unique_docs = stash_columns(self._docs, **identity).dropDuplicates(
            list(identity)
        )
        return restore_columns(
            unique_docs.join(representatives, list(identity), "left_semi"), self._docs
        )

    def _merged(self, groups: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the groups connected by ``edges`` and return the updated ``group`` of each ``node``."""
        edges = edges.join(sided(groups, "a"), "node_a").join(
            sided(groups, "b"), "node_b"
        )
        labels = connected_components(
            self._pin(edges.select("group_a", "group_b")), self._pin
        )
        relabelled = groups.join(
            self._pin(labels.toDF("group", "merged")), "group", "left"
        )
        return self._pin(
            relabelled.select("node", F.coalesce("merged", "group").alias("group"))
        )

    def _groups(self) -> DataFrame:
        """Assign each class to a connected component (``group``) without enumerating the edges within a component.

        Each class is first verified against a centre of its posting lists, which merges most of any large group in
        linear work; the full join then only compares across groups. Skewed posting lists, which still have many nodes
        outside the centre's group, are not expanded into pairs but re-indexed by their differences from a template.
        """
        index = self._index
        is_skewed = F.col("outsiders") > self._crowd
        postings = index.of_shingles()
        groups = self._merged(
            self._alone, index.verified(index.spokes(postings, per_node=1))
        )
        cross_group = index.contested(postings.join(groups, "node"))
        edges = index.verified(index.candidates(cross_group.filter(~is_skewed)))
        families = self._pin(
            cross_group.filter(is_skewed)
            .select(F.col("centre").alias("family"), "node")
            .distinct()
        )
        if not families.isEmpty():
            index = index.within(families)
            postings = index.of_differences(families)
            groups = self._merged(
                groups, index.verified(index.spokes(postings, per_node=2))
            )
            edges = edges.union(
                index.verified(
                    index.candidates(index.contested(postings.join(groups, "node")))
                )
            )
        return self._merged(groups, edges)

    def _labelled(self, groups: DataFrame) -> DataFrame:
        """Label each document with its group's representative (``first``), or with itself if it can match no other."""
        docs = self._sets.select(
            "doc_id", "key", F.col("size").alias("n_shingles"), "node"
        )
        grouped = docs.join(groups, "node")
        grouped = grouped.join(
            self._pin(
                grouped.groupBy("group").agg(F.min(_document_sort_key()).alias("first"))
            ),
            "group",
        )
        return (
            docs.filter(F.col("node").isNull())
            .withColumn("first", _document_sort_key())
            .unionByName(grouped.drop("group"))
        )
