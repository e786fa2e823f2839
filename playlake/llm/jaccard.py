"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

The global n-gram order is partitioned into fragments, which splits each document's set into
segments. Overlaps are counted per fragment, in the tasks that hold its segments, and summed per
pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics",
2017). Only pairs that share an n-gram early in the order can reach the threshold, so prefix
filtering skips all others. Boilerplate sorts last and generates no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.shingles import FRAGMENT_SHIFT, SHINGLES_PER_TASK, build_shingle_sets
from playlake.operators.graph import connected_components
from playlake.operators.joins import lookup_join
from playlake.storage.workspace import materialize

# Documents sharing an n-gram are paired in tiles of this size to spread the work across tasks.
TILE_SIZE = 128

_PAIR_COLUMNS = ("left_id", "right_id", "both_sizes")


class JaccardJoin:
    """Link documents whose `width`-word shingle sets have a similarity of at least `threshold`.

    Text is split on ASCII whitespace, A to Z are lower-cased, and shingles are identified by a
    64-bit hash. A text with fewer than `width` words is a single shingle. A null or blank text has
    an empty set and is never linked. Rows with the same `doc_id` form one document with the union
    of their sets; rows with a null `doc_id` are excluded from matching. Texts are never truncated,
    other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        shingles_per_task: int = SHINGLES_PER_TASK,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._ids = docs.select(F.col("doc_id").cast("long"))
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets = materialize(
            build_shingle_sets(docs, width, threshold, shingles_per_task), "sets"
        )
        representatives = self._sets.groupBy("signature").agg(
            F.min("doc_id").alias("representative")
        )
        members = lookup_join(self._sets, representatives, ["signature"])
        self._members = materialize(
            members.select("doc_id", "n_shingles", "representative"), "members"
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative`, the smallest id with the same set."""
        return self._members

    def links(self) -> DataFrame:
        """Return all links between representatives: `left_id` < `right_id`, `overlap`, `similarity`.

        Near-duplicate clusters have a quadratic number of links; `components` skips most of them.
        """
        probes = self._probes(self._prefixes().withColumn("component", F.col("id")))
        return self._verified(self._pairs_across_components(probes))

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents each is linked to."""
        groups = self._members.groupBy(F.col("representative").alias("other")).count()
        links = materialize(self.links().select("left_id", "right_id"), "links")
        edges = links.union(links.select("right_id", "left_id")).toDF(
            "representative", "other"
        )
        neighbours = lookup_join(
            edges.union(groups.select("other", "other")), groups, ["other"]
        )
        totals = neighbours.groupBy("representative").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        return lookup_join(self._members, totals, ["representative"])

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest id in the connected component. Documents sharing an n-gram
        are first compared with the most typical among them, which connects a near-duplicate cluster
        in linear time. Candidate pairs still in different components are compared next, so no link
        that affects the result is missed. All three columns are null when `doc_id` is null.
        """
        prefixes = materialize(self._prefixes(), "prefixes")
        components = self._connect(self._pairs_with_leaders(self._probes(prefixes)))
        labelled = lookup_join(
            prefixes, components.toDF("id", "component"), ["id"], "left"
        )
        probes = self._probes(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
        cross_component_pairs = materialize(
            self._pairs_across_components(probes), "pairs"
        )
        if not cross_component_pairs.isEmpty():
            components = self._connect(cross_component_pairs, components)

        roots = components.toDF("representative", "component")
        members = lookup_join(self._members, roots, ["representative"], "left")
        return lookup_join(self._ids, members, ["doc_id"], "left").select(
            "doc_id",
            F.when(F.isnotnull("doc_id"), F.zeroifnull("n_shingles")).alias(
                "n_shingles"
            ),
            F.coalesce("component", "representative", "doc_id").alias("component_id"),
        )

    def _connect(
        self, pairs: DataFrame, known_edges: DataFrame | None = None
    ) -> DataFrame:
        edges = (
            self._verified(pairs).select("left_id", "right_id").toDF("source", "target")
        )
        return connected_components(
            edges if known_edges is None else edges.union(known_edges)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""
        segments = self._sets.select("doc_id", F.explode("segments").alias("tokens"))
        segments = segments.select(
            "*", F.shiftright(F.col("tokens")[0], FRAGMENT_SHIFT)
        )
        left_segments = lookup_join(
            pairs, segments.toDF("left_id", "ours", "fragment"), ["left_id"]
        )
        right_segments = segments.toDF("right_id", "theirs", "fragment")
        overlap = F.col("overlap")
        total_size = F.col("both_sizes")
        return (
            lookup_join(left_segments, right_segments, ["fragment", "right_id"])
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum(F.size(F.array_intersect("ours", "theirs"))).alias("overlap"))
            .filter(self._is_enough(overlap, total_size))
            .withColumn("similarity", overlap / (total_size - overlap))
            .drop("both_sizes")
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator

    def _prefixes(self) -> DataFrame:
        """Return each representative's prefix, which holds the first token shared with any match."""
        min_overlap = F.floor(F.col("n_shingles") * float(self._threshold))
        prefix_length = (F.col("n_shared") - min_overlap + 1).cast("int")
        prefixes = self._sets.filter(F.size("segments") > 0).select(
            F.col("doc_id").alias("id"),
            F.col("n_shingles").alias("size"),
            "n_shared",
            F.slice(F.flatten("segments"), 1, prefix_length).alias("prefix"),
        )
        representatives = self._members.filter(
            F.col("doc_id") == F.col("representative")
        )
        return lookup_join(
            prefixes,
            representatives.select(F.col("doc_id").alias("id")),
            ["id"],
            "left_semi",
        )

    @staticmethod
    def _probes(prefixes: DataFrame) -> DataFrame:
        """Explode prefixes to one row per `token`. `holder.rest` counts this and later tokens."""
        n_remaining = F.col("n_shared") - F.col("at")
        posting = F.struct(
            (F.col("size") - n_remaining).alias("n_rarer"),
            "id",
            "size",
            n_remaining.alias("rest"),
            F.get("prefix", F.col("at") - 1).alias("previous"),
        )
        probes = prefixes.select("*", F.posexplode("prefix").alias("at", "token"))
        return probes.withColumn("holder", posting).drop(
            "id", "size", "n_shared", "prefix", "at"
        )

    def _pairs_with_leaders(self, probes: DataFrame) -> DataFrame:
        leaders = probes.groupBy("token").agg(F.min("holder").alias("other"))
        return self._candidates(lookup_join(probes, leaders, ["token"]))

    def _pairs_across_components(self, probes: DataFrame) -> DataFrame:
        """Pair documents sharing a token without enumerating pairs within its largest component."""
        largest = F.max(F.struct("count", "component"))
        cross_component_tokens = (
            probes.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                largest["component"].alias("largest"),
                F.ceil((F.sum("count") - largest["count"]) / TILE_SIZE).alias(
                    "n_tiles"
                ),
            )
            .filter(F.col("n_tiles") > 0)
        )
        postings = lookup_join(probes, cross_component_tokens, ["token"])
        outside_largest = postings.filter(
            F.col("component") != F.col("largest")
        ).select(
            "token",
            F.pmod(F.xxhash64("holder.id"), "n_tiles").alias("tile"),
            F.col("holder").alias("other"),
            F.col("component").alias("other_component"),
        )
        tiled = postings.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        )
        component = F.col("component")
        is_canonical = (component == F.col("largest")) | (
            component < F.col("other_component")
        )
        return self._candidates(
            lookup_join(tiled, outside_largest, ["token", "tile"]).filter(is_canonical)
        )

    def _candidates(self, token_matches: DataFrame) -> DataFrame:
        """Return distinct pairs that could meet the threshold if this is their first shared token."""
        left, right = F.col("holder"), F.col("other")
        total_size = left["size"] + right["size"]
        candidates = token_matches.filter(
            (left["id"] != right["id"])
            & F.coalesce(left["previous"] != right["previous"], F.lit(True))
            & self._is_enough(F.least(left["rest"], right["rest"]), total_size)
        )
        ids = (F.least(left["id"], right["id"]), F.greatest(left["id"], right["id"]))
        return candidates.select(*ids, total_size).toDF(*_PAIR_COLUMNS).distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each component, with all its columns.

    Blank texts and rows with a null id are never linked, so they are kept. Rows with the same id
    and text are deduplicated.
    """
    duplicate_flags = (
        JaccardJoin(docs, width, threshold)
        .components()
        .groupBy("doc_id", (F.col("doc_id") > F.col("component_id")).alias("goes"))
        .agg((F.count("*") > 1).alias("repeats"))
        .filter(F.col("goes") | F.col("repeats"))
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    flagged = lookup_join(
        keyed_docs,
        materialize(duplicate_flags, "fates"),
        ["doc_id"],
        "left",
        nulls_match=True,
    )
    unique_id_rows = flagged.filter(F.isnull("repeats")).select("row.*")
    duplicate_id_rows = flagged.filter(
        F.col("repeats") & ~F.col("goes").eqNullSafe(True)
    ).select("row.*")
    return unique_id_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))
