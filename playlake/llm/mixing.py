"""Weighted source mixing by hash-based sampling, using only DataFrame operations.

Each document gets a deterministic hash (`draw`). A source is repeated for as many full epochs as
its target allows, and documents that hash below its threshold are included once more. Thresholds
come from histograms of word counts per hash bucket. Only the boundary bucket is refined, so
documents are never sorted. All budgets use the same hashes, so a smaller mix is a subset of every
larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import total
from playlake.operators.joins import lookup_join
from playlake.operators.windows import PrecedingSum, apply_blocked_window
from playlake.storage.workspace import materialize

BUCKET_BITS = 10

_DRAW_BITS = 60


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last.

    Sources are numbered per range partition, so they do not need to fit in a single task.
    """
    sort_keys = ["is_null", "source"]
    sources = (
        docs.select(_source_column())
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    partitioned = sources.repartitionByRange(*sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "source-ranges")
    indexed = apply_blocked_window(
        materialized, [], sort_keys, F.col("range"), place=PrecedingSum(F.lit(1))
    )
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return indexed.select("source", weight.alias("weight"))


class SourceMix:
    """A sampling plan that makes per-source word counts proportional to `weights`.

    `docs` has `doc_id`, `source` and `text`, and `weights` has `source` and `weight`. Each value in
    `budgets` is a fraction of the total word count. Sources are capped at `max_epochs` epochs, and
    any shortfall is redistributed to the other sources by weight. A source's sampled word count
    differs from its target by at most half a document plus half a word.

    Words are delimited by ASCII whitespace, and null text has no words. Null is treated as a regular
    source, and sources with no weight or no words are excluded. Rows with the same id and text get
    the same hash, so they are sampled as one long document. Other columns do not affect sampling.
    Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 3,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._draw = F.shiftrightunsigned(doc_hash, 64 - _DRAW_BITS).alias("draw")
        word_count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        size = F.zeroifnull(word_count).cast("long").alias("size")
        self._sizes = materialize(
            docs.select("doc_id", _source_column(), size, self._draw), "sizes"
        )
        targets = _compute_targets(
            self._sizes, weights, sorted(set(map(float, budgets))), max_epochs
        )
        self.plan = materialize(_with_thresholds(targets, self._sizes), "mix")

    def quotas(self) -> DataFrame:
        """Return `size`, `copies` and sampled words (`taken`) for each input row and `budget`.

        Each result also includes its source's `source_size` and `target`.
        """
        joined = lookup_join(self._sizes, self.plan, ["source"], nulls_match=True)
        return joined.select(
            *("doc_id", "size", "source_size", "target"),
            (_copy_count() * F.col("size")).alias("taken"),
            _copy_count().alias("copies"),
            *("source", "budget"),
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the sampled documents for one of the planned budgets, with one row per copy.

        Adds or replaces the `epoch` column, which numbers each row's copies from 1.
        """
        rows = self._docs.select(
            _source_column(), self._draw, F.struct("*").alias("row")
        )
        plan = self.plan.filter(F.col("budget") == budget)
        sampled = lookup_join(rows, plan, ["source"], nulls_match=True).filter(
            _copy_count() > 0
        )
        copies = sampled.select(
            "row", F.explode(F.sequence(F.lit(1), _copy_count())).alias("epoch")
        )
        row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
        return copies.select(row_with_epoch.alias("row")).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` per source and budget, as full `epochs` plus remaining words (`rest`)."""
    positive_weights = weights.select(
        _source_column(), F.col("weight").cast("double")
    ).filter(F.col("weight") > 0)
    combined = sizes.select("source", "size").unionByName(
        positive_weights, allowMissingColumns=True
    )
    source_totals = combined.groupBy("source").agg(
        total("size").alias("source_size"),
        F.zeroifnull(F.max("weight")).alias("weight"),
    )
    sources = materialize(source_totals, "sources")
    max_words = F.col("source_size") * float(max_epochs)
    rates = [_solve_words_per_weight(sources, max_words, budget) for budget in budgets]
    budget_rates = F.explode(F.map_from_arrays(F.lit(budgets), F.lit(rates))).alias(
        "budget", "rate"
    )
    target_words = F.round("target").cast("long")
    words_per_epoch = F.greatest("source_size", F.lit(1))
    return (
        sources.select("*", budget_rates)
        .withColumn("target", F.least(F.col("weight") * F.col("rate"), max_words))
        .withColumn("epochs", F.call_function("div", target_words, words_per_epoch))
        .withColumn("rest", target_words % words_per_epoch)
        .drop("weight", "rate")
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Increase the words per unit weight until uncapped sources cover the capped ones' shortfall."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_capped, max_words)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the sampling `threshold` by refining each boundary bucket to a single hash value.

    That hash is included in the sample if it brings the word count closer to the target.
    """
    root_bucket = F.lit(0).cast("long").alias("bucket")
    boundaries = targets.filter(F.col("rest") > 0).select(
        "source", "budget", root_bucket, "rest"
    )
    for shift in range(_DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _refine_boundary_buckets(boundaries, sizes, shift), "boundaries"
        )
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    threshold = F.col("lowest") + (2 * F.col("rest") > F.col("words")).cast("long")
    thresholds = boundaries.select("source", "budget", threshold.alias("threshold"))
    plan = lookup_join(
        targets.drop("rest"), thresholds, ["source", "budget"], "left", nulls_match=True
    )
    return plan.withColumn("threshold", F.zeroifnull("threshold"))


def _refine_boundary_buckets(
    boundaries: DataFrame, sizes: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the first sub-bucket whose running total exceeds `rest`."""
    bucketed = sizes.withColumn("bucket", F.shiftright("draw", shift + BUCKET_BITS))
    histogram = (
        lookup_join(bucketed, boundaries, ["source", "bucket"], nulls_match=True)
        .groupBy(
            "source", "budget", "rest", F.shiftright("draw", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remainders = histogram.withColumn(
        "rest", F.col("rest") - running_total + F.col("words")
    )
    return remainders.filter(F.col("rest").between(0, F.col("words") - 1))
