"""An exact edit-distance self-join that avoids comparing all pairs within a group.

If two strings are at most ``k`` edits apart and the shorter is split into ``k + 1`` segments, one segment occurs
unchanged in the longer, near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Each string
is therefore indexed by its segments, and probes the index with the few substrings that could be another string's
segment. Only strings that share a bucket are compared.

A frequent segment, such as a common surname or "Trading", would produce a quadratic number of candidate pairs.
Two matching strings are still at most ``k`` edits apart once that segment is removed, so oversized buckets are
split recursively until they are small enough or their remaining strings are too short to split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null, make_struct
from tablewright.operators.joins import lookup_join
from tablewright.operators.sets import union_all
from tablewright.operators.skew import prepare_for_reuse
from tablewright.workspace import materialize, materialize_with_metrics

_TILE_ROWS = 512


def find_similar_pairs(
    df: DataFrame,
    by: Sequence[str],
    id_col: str,
    text_col: str,
    max_edits: int,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Find all pairs of rows with equal ``by`` keys whose strings are at most ``max_edits`` apart.

    Returns ``left_id`` < ``right_id``, ``by`` and ``edits``. Rows with a null in ``by`` or ``text_col`` never
    match. Buckets with more than ``max_bucket_size`` strings are split further; this does not affect the result.
    """
    valid_df = df.filter(all_not_null(*by, text_col)).select(
        F.struct(*by).alias("group"),
        column(text_col).alias("text"),
        column(id_col).alias("id"),
    )
    num_tiles = F.ceil(F.count("*") / _TILE_ROWS).cast("int")
    distinct_texts = prepare_for_reuse(
        valid_df.groupBy("group", "text").agg(num_tiles.alias("tiles"))
    )
    entries = distinct_texts.select(F.struct("group", "text", "tiles").alias("entry"))
    exact_matches = entries.select(
        F.col("entry").alias("left"),
        F.col("entry").alias("right"),
        F.lit(0).alias("edits"),
    )
    pairs = exact_matches.unionByName(
        _find_similar_texts(entries, max_edits, max_bucket_size)
    )

    # Salt the join key with a tile number, so that the many pairs of a frequent string are spread across tasks.
    salted = lookup_join(valid_df, distinct_texts, ["group", "text"], "inner")
    salted = salted.select(
        "group",
        "text",
        F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("tile"),
        "id",
    )
    for side in ("left", "right"):
        entry = F.col(side)
        exploded = pairs.select(
            "*",
            entry.group,
            entry.text,
            F.explode(F.sequence(F.lit(0), entry.tiles - 1)),
        )
        exploded = exploded.toDF(*pairs.columns, "group", "text", "tile")
        pairs = exploded.join(salted, ["group", "text", "tile"]).select(
            *pairs.columns, F.col("id").alias(f"{side}_id")
        )
    return pairs.filter(
        (F.col("edits") > 0) | (F.col("left_id") < F.col("right_id"))
    ).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "left.group.*",
        F.col("edits").cast("long"),
    )


def _find_similar_texts(
    entries: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return the unique pairs of non-identical strings within ``max_edits``, as ``left``, ``right`` and ``edits``."""
    pending = _build_initial_buckets(entries, max_edits)
    completed = []
    while True:
        pending = prepare_for_reuse(_split_buckets(pending, max_edits))
        bucket_sizes = (
            pending.filter(F.col("filed") & (F.col("size") > max_edits))
            .groupBy("bucket")
            .count()
        )
        oversized, metrics = materialize_with_metrics(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("bucket"),
            buckets=F.count("*"),
        )
        if not metrics["buckets"]:
            break
        completed.append(lookup_join(pending, oversized, ["bucket"], "left_anti"))
        pending = materialize(
            lookup_join(pending, oversized, ["bucket"], "left_semi").distinct()
        )
    bucketed = union_all([*completed, pending])

    index_df = bucketed.filter("filed").select("bucket", F.col("entry").alias("left"))
    probe_df = bucketed.filter(~F.col("filed")).select(
        "bucket", F.col("entry").alias("right")
    )
    is_candidate = (F.col("left.group") == F.col("right.group")) & (
        _length_sort_key("left") < _length_sort_key("right")
    )
    edits = F.levenshtein("left.text", "right.text", max_edits)
    candidates = lookup_join(
        probe_df, index_df, ["bucket"], "inner", condition=is_candidate
    )
    return (
        candidates.select("left", "right", edits.alias("edits"))
        .filter(F.col("edits") > 0)
        .distinct()
    )


def _length_sort_key(side: str) -> Column:
    return make_struct(length=F.length(f"{side}.text"), text=F.col(f"{side}.text"))


def _build_initial_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Index each string by group and length, and add probes for its own length and up to ``max_edits`` shorter.

    ``rest`` is the unmatched remainder of a string, and ``size`` is the length of the bucket's indexed remainders.
    """
    roles = [make_struct(filed=F.lit(True), shorter=F.lit(0))]
    roles += [
        make_struct(filed=F.lit(False), shorter=F.lit(length_diff))
        for length_diff in range(max_edits + 1)
    ]
    size = F.length("entry.text") - F.col("shorter")
    return (
        entries.select("entry", F.inline(F.array(*roles)))
        .filter(size >= 0)
        .select(
            "entry",
            "filed",
            F.xxhash64("entry.group", size).alias("bucket"),
            F.col("entry.text").alias("rest"),
            size.alias("size"),
        )
    )


def _split_buckets(pending: DataFrame, max_edits: int) -> DataFrame:
    """Split every bucket on one more segment, and remove that segment from ``rest``.

    Some matching segment has no more edits before it than preceding segments, and no more edits after it than
    following segments, which bounds how far it can have shifted.
    """
    segment, shift, rest, size = map(F.col, ("piece", "shift", "rest", "size"))
    segment_shifts = [
        make_struct(piece=F.lit(index), shift=F.lit(offset))
        for index in range(max_edits + 1)
        for offset in range(-index, index + 1)
    ]
    start, end = (
        ((size * boundary) / (max_edits + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    within_budget = F.abs(F.length(rest) - size - shift) <= max_edits - segment
    is_valid = F.when(F.col("filed"), shift == 0).otherwise(
        within_budget & (start >= 0) & (end <= F.length(rest))
    )
    return (
        pending.select("*", F.inline(F.array(*segment_shifts)))
        .filter(is_valid)
        .select(
            "entry",
            "filed",
            F.xxhash64(
                "bucket", segment, F.substring(rest, start + 1, end - start)
            ).alias("bucket"),
            F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
            (size - (end - start)).alias("size"),
        )
    )
