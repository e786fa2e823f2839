"""Learn title embeddings from play sequences without a centralised vocabulary.

Skip-gram models in effect factorise the pointwise mutual information of neighbouring items (Levy
and Goldberg, 2014). Here that matrix is built from consecutive plays and embedded by iterated
random projection (Zhang et al., "Billion-scale Network Embedding with Iterative Random
Projection", 2018): vectors are randomly initialised, then repeatedly averaged over neighbours.

Each task emits one partial sum per target title, and these sums dominate the shuffle. Titles by
the same artist share many neighbours, so they are co-located in groups called bundles. A title is
keyed by its bundle and its slot (position) in that bundle; neither affects the vector values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.activity import filter_plays, get_session_transitions
from playlake.functions.columns import most_frequent, total
from playlake.operators.joins import find_hot_keys, is_hot, lookup_join
from playlake.operators.stack import union_all
from playlake.session import get_shuffle_parallelism
from playlake.storage.workspace import materialize

BUNDLE_TITLES = 1024

_SLOT_KEYS = ["bundle", "slot"]


def embed_titles(events: DataFrame, dimensions: int = 32, steps: int = 4) -> DataFrame:
    """Return a unit-length `embedding` per played title; the dot product measures similarity.

    `n_contexts` counts transitions between the title and other titles. When it is 0, there is no
    training signal, so the title falls back to the weighted mean vector of its primary artist's
    learned titles. If there are none, it gets a random vector seeded by the artist.
    """
    transitions = get_session_transitions(events, "song").filter(
        F.col("song") != F.col("next_song")
    )
    pair_keys = F.least("song", "next_song").alias("a"), F.greatest(
        "song", "next_song"
    ).alias("b")
    pairs = materialize(transitions.groupBy(*pair_keys).count(), "pairs")
    titles = materialize(_build_title_index(events, pairs), "titles")
    linked = titles.filter(F.col("n_contexts") > 0)
    links = _compute_context_weights(pairs, linked)
    hot_keys = find_hot_keys(links, ["context_bundle"])

    vectors = linked.select(
        *_SLOT_KEYS, _random_vector(F.col("song"), dimensions).alias("vector")
    )
    # Initial vectors are hashed from title names, so generate them after the shuffle.
    initial = links.repartition(
        get_shuffle_parallelism(events.sparkSession), *_SLOT_KEYS
    )
    initial = initial.withColumn("vector", _random_vector(F.col("context"), dimensions))
    for step in range(steps):
        contexts = _with_context_vectors(links, vectors, hot_keys) if step else initial
        vectors = _normalize_vectors(
            contexts.groupBy(*_SLOT_KEYS).agg(
                _weighted_vector_sum("weight", dimensions)
            )
        )
    learned = materialize(vectors.join(linked.hint("merge"), _SLOT_KEYS), "vectors")

    artist_sums = learned.groupBy("artist").agg(
        _weighted_vector_sum("n_contexts", dimensions)
    )
    unlinked = lookup_join(
        titles.filter(F.col("n_contexts") == 0), artist_sums, ["artist"], "left"
    )
    vector = F.coalesce(
        "vector", _random_vector(F.coalesce("artist", "song"), dimensions)
    )
    all_vectors = _normalize_vectors(
        learned.unionByName(unlinked.withColumn("vector", vector))
    )
    embedding = F.col("vector").cast("array<float>").alias("embedding")
    return all_vectors.select("song", "n_contexts", embedding)


def _build_title_index(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each played title with its `artist`, `n_contexts`, `bundle` and `slot`."""
    endpoints = pairs.select(F.explode(F.array("a", "b")).alias("song"), "count")
    context_counts = endpoints.groupBy("song").agg(total("count").alias("n_contexts"))
    played = materialize(
        _get_primary_artists(events).join(context_counts, "song", "left"), "played"
    )
    n_bundles = F.ceil(F.count("*") / BUNDLE_TITLES).alias("n_bundles")
    titles = lookup_join(
        played, played.groupBy("artist").agg(n_bundles), ["artist"], "left"
    )
    bundle = F.hash(F.coalesce("artist", "song"), F.pmod(F.hash("song"), "n_bundles"))
    # Sort titles without contexts last so the slots of a bundle's vectors are contiguous.
    bundle_window = Window.partitionBy("bundle").orderBy(F.isnull("n_contexts"), "song")
    slot = F.row_number().over(bundle_window).alias("slot")
    n_contexts = F.zeroifnull("n_contexts").alias("n_contexts")
    return titles.withColumn("bundle", bundle).select(
        "song", "artist", n_contexts, "bundle", slot
    )


def _with_context_vectors(
    links: DataFrame, vectors: DataFrame, hot: list[int]
) -> DataFrame:
    """Add each link's context `vector` by joining on bundle; salt `hot` bundles to reduce skew."""
    n_salts = get_shuffle_parallelism(links.sparkSession)
    salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot(["bundle"], hot), n_salts - 1).otherwise(0))
    )
    bundles = (
        vectors.withColumn("salt", salts)
        .groupBy(F.col("bundle").alias("context_bundle"), "salt")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "vector"))).alias("slots"))
    )
    salt = F.when(
        is_hot(["context_bundle"], hot), F.pmod(F.hash(*_SLOT_KEYS), F.lit(n_salts))
    )
    salted = links.withColumn("salt", salt.otherwise(0))
    joined = salted.join(bundles.hint("merge"), ["context_bundle", "salt"])
    return joined.withColumn(
        "vector", F.element_at("slots", F.col("context_slot"))["vector"]
    )


def _get_primary_artists(events: DataFrame) -> DataFrame:
    play_counts = filter_plays(events, "song").groupBy("song", "artist").count()
    return play_counts.groupBy("song").agg(
        most_frequent("artist", "count").alias("artist")
    )


def _random_vector(name: Column, dimensions: int) -> Column:
    return F.array(*(F.hash(name, F.lit(dim)) / 2**31 for dim in range(dimensions)))


def _weighted_vector_sum(weight_col: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of `vector`."""
    sums = (
        F.sum(F.col("vector")[dim] * F.col(weight_col)) for dim in range(dimensions)
    )
    return F.array(*sums).alias("vector")


def _compute_context_weights(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each title-context `weight` as pair count times pointwise mutual information (PMI).

    Pairs with non-positive PMI, such as a popular title co-occurring only by chance, are
    uninformative and dropped. Every title also gets a self-loop with weight 1.
    """
    total_contexts = titles.agg(F.sum("n_contexts")).scalar()
    for side in "ab":
        lookup = titles.select("song", F.struct(*_SLOT_KEYS, "n_contexts")).toDF(
            side, f"of_{side}"
        )
        pairs = lookup_join(pairs, lookup.hint("merge"), [side])
    expected = F.col("of_a.n_contexts") / total_contexts * F.col("of_b.n_contexts")
    weighted = pairs.withColumn(
        "weight", F.col("count") * F.log(F.col("count") / expected)
    )
    keys = {
        s: [F.col(f"of_{s}.{name}").alias(f"{s}_{name}") for name in _SLOT_KEYS]
        for s in "ab"
    }
    positive_links = weighted.filter(F.col("weight") > 0).select(
        "a", *keys["a"], "b", *keys["b"], "weight"
    )
    positive_links = materialize(positive_links, "links")
    directed_links = (
        positive_links.select(
            "a_bundle", "a_slot", "b", "b_bundle", "b_slot", "weight"
        ),
        positive_links.select(
            "b_bundle", "b_slot", "a", "a_bundle", "a_slot", "weight"
        ),
        titles.select(*_SLOT_KEYS, "song", *_SLOT_KEYS, F.lit(1.0)),
    )
    output_columns = [
        *_SLOT_KEYS,
        "context",
        "context_bundle",
        "context_slot",
        "weight",
    ]
    return union_all(links.toDF(*output_columns) for links in directed_links)


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    l2_norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    norms = F.array_repeat(l2_norm, F.size("vector"))
    return vectors.withColumn(
        "vector", F.zip_with("vector", norms, lambda x, norm: x / norm)
    )
