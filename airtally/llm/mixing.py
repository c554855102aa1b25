"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a deterministic hash. A source contributes a number of full epochs plus the
documents whose hash is below a threshold. The threshold comes from a histogram of word counts by
hash bucket, in which only the boundary bucket is refined. Because the hashes are fixed, the mix for
a smaller budget is always a subset of the mix for a larger one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtally.llm.corpus import Corpus, add_row_numbers
from airtally.llm.expressions import with_columns_no_inline, words
from airtally.llm.staging import stage, staged

# Each level splits the boundary bucket into at most 4,096 buckets, until all 64 hash bits are used.
_LEVEL_SHIFTS = (52, 40, 28, 16, 4, 0)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times to sample each document for a weighted mix of sources.

    The budget is ``budget_share`` times the total word count. ``weights`` is a mapping or a
    two-column DataFrame of sources and weights. The budget is allocated by weight, with each
    source capped at ``max_epochs`` times its size and the excess redistributed. Documents are
    never split, so a source deviates from its target by at most half a document.

    Returns every row with ``size`` (word count), its source's ``source_size`` and ``target``,
    ``copies`` (times sampled) and ``taken`` (words sampled). Null is treated as a regular source,
    and sources without a positive weight are not sampled. Null and empty texts have size 0 and are
    never sampled. Duplicate rows and ids are sampled independently. Other columns pass through
    unless they share a name with an output column. Empty input returns an empty result. The mix is
    deterministic for a given input and seed.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    corpus = Corpus.of(docs, id=id_col, text=text_col, source=source_col).numbered()
    df = with_columns_no_inline(corpus.rows, size=size(words(col("text"))).cast("long"))
    # Wrapping the source in a struct makes the join key null-safe.
    # Hashes of distinct longs never collide.
    df = df.withColumns({"key": struct("source"), "draw": xxhash64(lit(seed), "row")})
    plan = _build_sampling_plan(
        df.select("key", "draw", "size"),
        _build_weight_table(docs, weights),
        budget_share,
        max_epochs,
    )

    row_hash = col("draw")
    threshold = col("threshold")
    in_partial_epoch = (row_hash < threshold) | (
        (row_hash == threshold) & col("inclusive")
    )
    copies = when(
        col("size") > 0, col("epochs") + in_partial_epoch.cast("long")
    ).otherwise(0)
    return corpus.result(
        df.join(plan, "key"),
        {
            "size": col("size"),
            "source_size": col("source_size"),
            "target": col("target"),
            "copies": copies,
            "taken": copies * col("size"),
        },
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = Corpus.of(docs, source=source_col).rows.select("source").distinct()
    weight = get(lit(list(cycle)), (col("row") % len(cycle)).cast("int"))
    return add_row_numbers(sources, asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def compute_budget_thresholds(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``key`` and ``budget``, find the hash at which cumulative size reaches the budget.

    ``draws`` has ``key``, a unique hash in ``draw`` and a positive ``size``. A key may have several
    budgets below its total size, which produce nested samples. ``inclusive`` is true if including
    the document at the ``threshold`` gets at least as close to the budget as excluding it.
    """
    candidates = draws.join(budgets.withColumn("left", col("budget")), "key")
    window = Window.partitionBy("key", "budget").orderBy("bucket")
    for shift in _LEVEL_SHIFTS:
        bucketed = candidates.withColumn("bucket", shiftright("draw", shift))
        boundary_buckets = stage(
            bucketed.groupBy("key", "budget", "left", "bucket")
            .agg(
                F.sum("size").alias("words"),
                count("*").alias("documents"),
                F.min("draw").alias("threshold"),
            )
            .withColumn(
                "left", col("left") - (F.sum("words").over(window) - col("words"))
            )
            .filter((col("left") >= 0) & (col("left") < col("words")))
        )
        if boundary_buckets.filter(col("documents") > 1).isEmpty():
            break
        join_keys = ["key", "budget", "bucket"]
        candidates = stage(
            bucketed.drop("left").join(
                boundary_buckets.select(*join_keys, "left"), join_keys
            )
        )
    is_inclusive = 2 * col("left") >= col("words")
    return boundary_buckets.select(
        "key", "budget", "threshold", is_inclusive.alias("inclusive")
    )


def _build_weight_table(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
    return (
        weights.toDF("source", "weight")
        .filter(col("weight") > 0)
        .groupBy(struct("source").alias("key"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )


@staged
def _build_sampling_plan(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full epochs and hash threshold for the partial epoch."""
    draws = stage(draws)
    source_sizes = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = stage(
        source_sizes.join(weights, "key", "left")
        .fillna({"weight": 0.0})
        .withColumn("cap", col("source_size") * max_epochs)
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    allocation = col("weight") * _words_per_weight(sources, budget)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = (
        sources.withColumn(
            "target", when(col("weight") > 0, least(allocation, "cap")).otherwise(0.0)
        )
        .withColumn("epochs", epochs)
        .withColumn("budget", greatest(expr("target - epochs * source_size"), lit(0.0)))
    )
    thresholds = compute_budget_thresholds(
        draws.filter("size > 0"), targets.select("key", "budget")
    )
    return targets.join(thresholds.drop("budget"), "key", "left")


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that exhaust the budget under the caps (water-filling)."""
    rate = 0.0
    while True:
        is_capped = col("cap") < col("weight") * rate
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_rate = (budget - capped_words) / uncapped_weight
        if next_rate <= rate:
            return rate
        rate = next_rate
