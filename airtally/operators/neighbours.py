"""Cosine nearest-neighbour search over sparse vectors, with a fixed candidate count per iteration.

Each vector is first compared with the highest-weight vectors in each of its features' posting
lists, and with adjacent vectors when sorted by top features. Any vector not compared has no greater
weight in a shared feature than those postings, which gives an upper bound on missed similarities
(Fagin, Lotem and Naor). If that bound does not guarantee the target accuracy, the search expands to
neighbours of neighbours (NN-Descent; Dong, Charikar and Li, 2011) until it stops improving.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from airtally.functions.measures import square, sum_or_zero
from airtally.operators.groups import top_n_per_group, with_group_totals
from airtally.sources.scratch import materialize, materialize_with_metrics

# Keep this multiple of the requested number of neighbours during the search.
_SEARCH_BREADTH = 2

# Stop when an iteration improves the result by less than this fraction of the allowed error.
_MIN_GAIN = 0.1

_VECTORS_PER_SORTED_BLOCK = 10_000


def nearest_neighbours(vectors: DataFrame, k: int, accuracy: float) -> DataFrame:
    """Return up to ``k`` rows per vector: ``id``, ``neighbour``, exact ``similarity``, ``place``.

    ``vectors`` has a positive ``amount`` per ``id`` and ``feature``, and should be materialized.
    The target is a total similarity of ``accuracy`` times that of the true nearest neighbours. The
    search stops when that is guaranteed, or when an iteration yields negligible improvement.
    """
    entries = materialize(
        with_group_totals(
            vectors, ["id"], norm=sqrt(F.sum(square("amount"))), width=count("*")
        ).select(
            "id", "width", "feature", (col("amount") / col("norm")).alias("weight")
        )
    )
    breadth, depth = _SEARCH_BREADTH * k, 2 * k + 2
    postings = materialize(
        top_n_per_group(entries, ["feature"], [desc("weight"), "id"], depth + 1)
    )
    top_postings = postings.filter(col("place") <= depth).select(
        "feature", struct("width", "id").alias("other")
    )
    candidates = _find_sorted_neighbours(entries, k).union(
        entries.join(top_postings, "feature").select(struct("width", "id"), "other")
    )
    cutoff_postings = postings.filter(col("place") > depth)
    previous_total = 0.0
    while True:
        neighbours = materialize(_select_top_neighbours(candidates, entries, breadth))
        top_k = neighbours.filter(col("place") <= k)
        shortfalls, metrics = materialize_with_metrics(
            _compute_accuracy_shortfalls(entries, cutoff_postings, top_k, k, accuracy),
            shortfall=sum_or_zero("shortfall"),
            found=sum_or_zero("found"),
        )
        tolerance = max(_MIN_GAIN * (1 - accuracy), 1e-12) * metrics["found"]
        if metrics["shortfall"] <= 0 or metrics["found"] - previous_total <= tolerance:
            neighbour = col("other.id").alias("neighbour")
            return top_k.select("one.id", neighbour, "similarity", "place")
        unresolved_ids = shortfalls.filter(col("shortfall") > 0).select("id")
        candidates = neighbours.select("one", "other").union(
            _find_two_hop_candidates(neighbours, unresolved_ids, breadth)
        )
        previous_total = metrics["found"]


def _find_two_hop_candidates(
    neighbours: DataFrame, unresolved_ids: DataFrame, breadth: int
) -> DataFrame:
    """Pair each unresolved vector with its neighbours' forward and closest reverse neighbours."""
    reversed_edges = neighbours.selectExpr("other AS one", "one AS other", "similarity")
    reverse_neighbours = top_n_per_group(
        reversed_edges, ["one"], [desc("similarity"), "other"], breadth
    )
    second_hops = (
        neighbours.unionByName(reverse_neighbours)
        .selectExpr("one.id AS via", "other")
        .distinct()
    )
    return (
        neighbours.selectExpr("one.id", "one", "other.id AS via")
        .join(unresolved_ids, "id", "semi")
        .join(materialize(second_hops), "via")
        .select("one", "other")
    )


def _find_sorted_neighbours(entries: DataFrame, k: int) -> DataFrame:
    """Pair each vector with the next ``k`` that share its top two features, ordered by weight."""
    top_features = top_n_per_group(entries, ["id"], [desc("weight"), "feature"], 2)
    signatures = top_features.groupBy("id", "width").agg(
        xxhash64(min_by("feature", "place"), max_by("feature", "place")).alias(
            "signature"
        ),
        F.max("weight").alias("weight"),
    )
    num_blocks = ceil(count("*") / _VECTORS_PER_SORTED_BLOCK)
    block_window = Window.partitionBy("signature", pmod(xxhash64("id"), "blocks"))
    following_window = block_window.orderBy("weight", "id").rowsBetween(1, k)
    return (
        with_group_totals(materialize(signatures), ["signature"], blocks=num_blocks)
        .withColumn("one", struct("width", "id"))
        .withColumn("others", collect_list("one").over(following_window))
        .select("one", explode("others").alias("other"))
    )


def _select_top_neighbours(
    candidates: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    """Return each vector's top ``k`` by cosine, scoring each pair once over the sparser vector."""
    pairs = (
        candidates.filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )
    narrow_entries = entries.select(col("id").alias("narrow_id"), "feature", "weight")
    wide_entries = entries.select(
        col("id").alias("wide_id"), "feature", col("weight").alias("match")
    )
    symmetric_pairs = array(
        struct("one", "other"),
        struct(col("other").alias("one"), col("one").alias("other")),
    )
    similarities = (
        pairs.withColumns({"narrow_id": col("one.id"), "wide_id": col("other.id")})
        .join(narrow_entries, "narrow_id")
        .join(wide_entries, ["wide_id", "feature"])
        .groupBy("one", "other")
        .agg(least(F.sum(col("weight") * col("match")), lit(1.0)).alias("similarity"))
        .select(inline(symmetric_pairs), "similarity")
    )
    return top_n_per_group(similarities, ["one"], [desc("similarity"), "other"], k)


def _compute_accuracy_shortfalls(
    entries: DataFrame,
    cutoff_postings: DataFrame,
    top_k: DataFrame,
    k: int,
    accuracy: float,
) -> DataFrame:
    """Compute each vector's worst-case similarity shortfall against the target accuracy."""
    weight_bounds = cutoff_postings.select("feature", col("weight").alias("ceiling"))
    norm_bound = sqrt(sum_or_zero(when(col("ceiling").isNotNull(), square("weight"))))
    similarity_bounds = (
        entries.join(weight_bounds, "feature", "left")
        .groupBy("id")
        .agg(
            least(sum_or_zero(col("weight") * col("ceiling")), norm_bound).alias(
                "missable"
            )
        )
    )
    upper_bound = col("missable")
    similarity = col("similarity")
    max_gain = F.sum(greatest(upper_bound - similarity, lit(0.0)))
    max_gain += (k - count(similarity)) * upper_bound
    total = sum_or_zero(similarity)
    return (
        similarity_bounds.join(top_k.select("one.id", similarity), "id", "left")
        .groupBy("id", "missable")
        .agg(
            (accuracy * (total + max_gain) - total).alias("shortfall"),
            total.alias("found"),
        )
    )
