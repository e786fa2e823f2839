"""An exact edit-distance join that compares only strings sharing a segment.

If a string is split into `max_edits + 1` segments, the edits leave at least one segment unchanged.
The bounds on which shifts to probe come from Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import floor_div
from playlake.operators.joins import lookup_join


def edit_distance_join(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the distinct pairs with matching `keys` and an edit distance of at most `max_edits`.

    Compares the `query` and `target` columns and adds the distance, in code points, as `edits`.
    """
    segments = range(max_edits + 1)
    offsets = range(-max_edits, max_edits + 1)
    placements = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    probes = _with_signatures(queries, "query", keys, len(segments), placements)
    index = _with_signatures(
        targets, "target", keys, len(segments), [(s, 0, 0) for s in segments]
    )
    candidates = lookup_join(probes, index, [*keys, "_signature"]).drop("_signature")
    distances = candidates.withColumn(
        "edits", F.levenshtein("query", "target", max_edits)
    )
    return distances.filter(F.col("edits") >= 0).distinct()


def _with_signatures(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    n_segments: int,
    placements: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Explode each row into one signature per `(segment, length_diff, shift)` placement.

    Segment bounds are those of a target `length_diff` shorter than the text, offset by `shift`.
    """
    segment, length_diff, shift = (F.col("_placement")[i] for i in range(3))
    target_length = F.length(text_col) - length_diff

    def get_offset(segment_index: Column) -> Column:
        return floor_div(segment_index * target_length, n_segments).cast("int")

    substring = F.substring(
        text_col,
        get_offset(segment) + shift + 1,
        get_offset(segment + 1) - get_offset(segment),
    )
    return (
        df.withColumn("_placement", F.explode(F.lit([list(p) for p in placements])))
        .withColumn("_signature", F.xxhash64(*keys, target_length, segment, substring))
        .drop("_placement")
    )
