"""Candidate pair generation and verification using an inverted index of set prefixes.

The posting lists support any join in which two sets match if their overlap is at least the sum of their ``need``
values. A posting records that ``node`` has ``token`` in its prefix and requires ``matches`` shared prefix tokens.
``reach`` is the largest partner ``need`` that the tokens from that position onward can still satisfy, and
``centrality`` measures how representative the node is.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import Materializer


def sided(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Suffix every column except ``join_keys`` with ``side``, for use as one side of a pairwise join."""
    return df.toDF(
        *(name if name in join_keys else f"{name}_{side}" for name in df.columns)
    )


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index over ``sets`` for a Jaccard join with a threshold of ``percent``.

    ``sets`` has columns ``node``, ``size``, ``shared``, ``prefix`` and ``matches``. Required and actual overlaps are
    scaled to integers, so that pairs exactly on the threshold are kept.
    """

    sets: DataFrame
    percent: int
    pin: Materializer
    tile: int

    def _need(self, n_tokens: Column) -> Column:
        """Return a set's scaled share of the required overlap.

        Similar sets differ in at most (1 - t) / (1 + t) of their combined size; the remaining tokens must overlap.
        """
        return (100 + self.percent) * n_tokens.cast("long") - (
            100 - self.percent
        ) * F.col("size")

    def _reach(self, overlap: Column) -> Column:
        return (2 * (100 + self.percent) * overlap.cast("long") - F.col("need")).alias(
            "reach"
        )

    def _with_totals(self, df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Join per-key aggregates onto ``df``. They are materialised first so that the join can split skewed keys."""
        return df.join(self.pin(df.groupBy(key).agg(*aggregates)), key)

    def within(self, nodes: DataFrame) -> "PrefixIndex":
        """Return a copy of the index restricted to ``nodes``."""
        return replace(self, sets=self.pin(self.sets.join(nodes, "node", "left_semi")))

    def of_shingles(self) -> DataFrame:
        """Build the postings for the adaptive prefix of every set."""
        prefix = F.posexplode(F.slice("shared", 1, F.col("prefix"))).alias(
            "position", "token"
        )
        required_overlap = self._need(F.col("size")).alias("need")
        length = F.size("shared").alias("length")
        df = self.sets.select(
            "node", "size", "matches", required_overlap, length, prefix
        )
        remaining = F.col("length") - F.col("position")
        reach = self._reach(F.least(remaining + F.col("matches") - 1, "length"))
        return df.select(
            "token",
            "node",
            "need",
            "matches",
            reach,
            (remaining / F.col("size")).alias("centrality"),
        )

    def of_differences(self, families: DataFrame) -> DataFrame:
        """Build postings from the symmetric difference between each ``node`` and the template of its ``family``.

        The template is the set of shingles found in most of the family. Edited copies of a template all land in the
        same shingle posting lists, even when they are not similar. Their differences from the template preserve the
        pairwise distances exactly, but are small and more selective.
        """
        members = families.join(self.sets, "node")
        sizes = families.groupBy("family").agg(F.count("*").alias("members"))
        frequent = (
            members.select("family", F.explode("shared").alias("shingle"))
            .groupBy("family", "shingle")
            .count()
        )
        frequent = frequent.join(sizes, "family").filter(
            2 * F.col("count") > F.col("members")
        )
        templates = self.pin(
            frequent.groupBy("family").agg(F.collect_list("shingle").alias("template"))
        )
        template = F.coalesce("template", F.array())
        symmetric_diff = F.concat(
            F.array_except(template, "shared"), F.array_except("shared", template)
        )
        members = members.join(templates, "family", "left").withColumn(
            "differing", symmetric_diff
        )
        required_overlap = self._need(
            F.size("differing") + F.col("size") - F.size("shared")
        ).alias("need")
        members = self.pin(
            members.select("family", "node", required_overlap, "differing")
        )

        df = members.withColumn("differing", F.explode("differing"))
        df = df.withColumn("token", F.xxhash64("family", "differing"))
        df = self._with_totals(df, "token", F.count("*").alias("holders")).filter(
            F.col("holders") > 1
        )
        remaining = F.row_number().over(
            Window.partitionBy("family", "node").orderBy(F.desc("holders"), "token")
        )
        # Nodes very close to the template can match without sharing a difference, so add a catch-all list per family.
        catch_all = members.select(
            F.xxhash64("family"), "node", "need", self._reach(F.lit(0))
        )
        postings = df.select("token", "node", "need", self._reach(remaining)).union(
            catch_all
        )
        return self.pin(
            postings.withColumns({"matches": F.lit(1), "centrality": -F.col("need")})
        )

    def _with_centre(self, postings: DataFrame, centre: Column) -> DataFrame:
        """Prune postings that can match nothing in their list, and add ``centre`` from its most central posting."""
        df = self._with_totals(
            postings,
            "token",
            F.max(F.struct("centrality", "node", centre.alias("centre")))[
                "centre"
            ].alias("centre"),
            F.min("need").alias("least_need"),
            F.max("reach").alias("most_reach"),
        )
        can_match = (F.col("reach") >= F.col("least_need")) & (
            F.col("need") <= F.col("most_reach")
        )
        return df.filter(can_match).select(*postings.columns, "centre")

    def spokes(self, postings: DataFrame, per_node: int) -> DataFrame:
        """Pair each node with up to ``per_node`` list centres: guaranteed matches first, then the most frequent."""
        df = self._with_centre(postings, F.struct("node", "need")).filter(
            F.col("node") != F.col("centre.node")
        )
        is_guaranteed = (F.col("need") + F.col("centre.need") <= 0).alias("sure")
        pairs = df.groupBy(
            F.col("node").alias("node_a"),
            F.col("centre.node").alias("node_b"),
            is_guaranteed,
        ).count()
        rank = F.row_number().over(
            Window.partitionBy("node_a").orderBy(
                F.desc("sure"), F.desc("count"), "node_b"
            )
        )
        return (
            pairs.withColumn("rank", rank)
            .filter(F.col("rank") <= per_node)
            .select("node_a", "node_b")
        )

    def contested(self, postings: DataFrame) -> DataFrame:
        """Return the posting lists that span more than one ``group``.

        Adds each list's length (``entries``) and its number of postings outside the centre's group (``outsiders``).
        """
        df = self._with_centre(postings, F.col("group")).withColumn(
            "outside", F.col("group") != F.col("centre")
        )
        # Materialise first: aggregating directly after the join would force each posting list into a single task.
        df = self.pin(df)
        counts = F.count("*").alias("entries"), F.count_if("outside").alias("outsiders")
        return self.pin(
            df.join(
                self.pin(df.groupBy("token").agg(*counts).filter("outsiders > 0")),
                "token",
            )
        )

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return the cross-group pairs that co-occur in the required number of posting lists.

        ``postings`` comes from ``contested``. Long lists are split into tiles to limit skew.
        """
        n_tiles = {
            "a": F.ceil(F.col("outsiders") / self.tile),
            "b": F.ceil(F.col("entries") / self.tile),
        }
        join_keys = ["token", "tile_a", "tile_b"]

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            df = df.withColumn(
                f"tile_{side}", F.pmod(F.xxhash64("node"), n_tiles[side])
            )
            df = df.withColumn(
                f"tile_{other_side}",
                F.explode(F.sequence(F.lit(0), n_tiles[other_side] - 1)),
            )
            return sided(df, side, *join_keys)

        joined = assign_tiles(postings.filter("outside"), "a", "b").join(
            assign_tiles(postings, "b", "a"), join_keys
        )
        is_canonical = ~F.col("outside_b") | (F.col("group_a") < F.col("group_b"))
        joined = joined.filter(
            is_canonical
            & (F.col("need_a") <= F.col("reach_b"))
            & (F.col("need_b") <= F.col("reach_a"))
        )
        endpoints = F.least("node_a", "node_b").alias("node_a"), F.greatest(
            "node_a", "node_b"
        ).alias("node_b")
        pairs = joined.groupBy(
            *endpoints, F.least("matches_a", "matches_b").alias("demanded")
        ).count()
        return pairs.filter(F.col("count") >= F.col("demanded")).select(
            "node_a", "node_b"
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs (``node_a``, ``node_b``) that meet the threshold, with their ``jaccard`` similarity.

        Candidates are materialised first so that Spark knows their size and can avoid shuffling the sets when there
        are few candidates.
        """
        sets = self.sets.select("node", "size", "shared")
        pairs = (
            self.pin(candidates)
            .join(sided(sets, "b"), "node_b")
            .join(sided(sets, "a"), "node_a")
        )
        # Wrap the intersection in a generator so that Spark does not recompute it for each reference.
        overlap = F.explode(
            F.array(F.size(F.array_intersect("shared_a", "shared_b")).cast("long"))
        ).alias("common")
        pairs = pairs.select(
            "node_a",
            "node_b",
            (F.col("size_a") + F.col("size_b")).alias("sizes"),
            overlap,
        )
        union_size = F.col("sizes") - F.col("common")
        similar_pairs = pairs.filter(100 * F.col("common") >= self.percent * union_size)
        return similar_pairs.select(
            "node_a", "node_b", (F.col("common") / union_size).alias("jaccard")
        )
