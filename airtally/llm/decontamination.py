"""Benchmark contamination detection using size-partitioned MinHash (Zhu et al., 2016).

A short item and a long document have near-zero Jaccard similarity even if the document contains
the item. Items are therefore partitioned by size, and for each partition, document signatures are
computed over windows as long as its largest item. The containment threshold then gives a lower
bound on the probability that each MinHash matches that of some window. This determines how many
matches a candidate needs, regardless of document length or where the item's shingles occur.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from airtally.llm.corpus import Corpus, join_with_bitmap_filter
from airtally.llm.staging import stage, staged
from airtally.llm.tasks import (
    build_translation_table,
    flat_map_last_column,
    shingle_hashes,
    sorted_distinct,
)

# Maximum probability of missing a pair whose containment is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-9

_ALPHANUMERIC_TABLE = build_translation_table(bytes.isalnum)
_SHINGLE_BATCH_SIZE = 4_096

# The Bloom filter of item shingles is the only broadcast and is capped at 32 MB. A larger
# benchmark saturates it, which lets more windows into the join but does not affect the results.
_BLOOM_BITS_PER_SHINGLE = 64
_MAX_FILTER_BITS = 1 << 28
_BLOOM_NUM_HASHES = 8


def find_benchmark_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    hashes: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain at least ``threshold`` of a benchmark item's distinct shingles.

    A shingle is ``width`` consecutive words, ignoring case and ASCII punctuation. A shorter item
    forms a single shingle and matches only documents consisting of exactly those words. ``hashes``
    is the MinHash signature length. Every candidate is verified by computing its exact containment.

    Returns every row with ``contaminated``, the sorted matching ``item_ids``, and their maximum
    ``containment`` (0 if none). Null and empty texts never match. Duplicate rows and null IDs in
    either input are processed normally, and ``item_ids`` is deduplicated. Other columns pass
    through unless they share a name with an output column. Either input may be empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    corpus = Corpus.of(docs_df, id=id_col, text=text_col).numbered()
    text = lower("text").cast("binary").alias("text")
    benchmark = Corpus.of(items_df, item_id=item_id_col, text=item_text_col).rows
    matches_df = _find_contained_items(
        corpus.rows.select("row", text),
        benchmark.select("item_id", text),
        threshold,
        width,
        hashes,
    )
    return corpus.result(
        join_with_bitmap_filter(corpus.rows, matches_df, "row", "left"),
        {
            "contaminated": col("item_ids").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "containment": coalesce("containment", lit(0.0)),
        },
    )


def required_minhash_matches(
    threshold: float, min_size: int, window: int, hashes: int
) -> int:
    """Return the most MinHash matches a partition can require within ``MAX_FALSE_NEGATIVE_RATE``.

    An item's minimum-hash shingle is in the document with probability at least ``threshold``. If
    so, it is also the minimum of its window, which has at most ``window`` unrelated shingles, with
    probability at least ``min_size / (min_size + window)``.
    """
    match_prob = threshold * min_size / (min_size + window)
    binomial_cdf = accumulate(
        math.comb(hashes, k) * match_prob**k * (1 - match_prob) ** (hashes - k)
        for k in range(hashes)
    )
    if not (
        min_matches := sum(
            miss_prob <= MAX_FALSE_NEGATIVE_RATE for miss_prob in binomial_cdf
        )
    ):
        raise ValueError(f"{hashes} hashes are too few for a threshold of {threshold}")
    return min_matches


@staged
def _find_contained_items(
    texts: DataFrame, benchmark: DataFrame, threshold: float, width: int, hashes: int
) -> DataFrame:
    multipliers = (
        np.random.default_rng(0).integers(1 << 64, size=hashes, dtype=np.uint64) | 1
    )
    items_df = stage(_compute_item_signatures(benchmark, width, multipliers))
    # Safe to collect: there is only one row per power-of-two size partition.
    size_aggs = F.min("size"), F.max("size"), F.sum("size")
    partition_stats = items_df.groupBy("partition").agg(*size_aggs).collect()
    windows = {partition: max_size for partition, _, max_size, _ in partition_stats}
    required_matches = lit(None)
    for partition, min_size, max_size, _ in partition_stats:
        min_matches = required_minhash_matches(threshold, min_size, max_size, hashes)
        required_matches = when(col("partition") == partition, min_matches).otherwise(
            required_matches
        )

    bloom = _build_bloom_filter(
        items_df, sum(num_shingles for *_, num_shingles in partition_stats)
    )
    doc_signatures_df = stage(
        _compute_document_signatures(texts, width, multipliers, windows, bloom)
    )
    candidates_df = (
        doc_signatures_df.select("row", explode("keys").alias("key"))
        .join(items_df.select("item", "partition", explode("keys").alias("key")), "key")
        .groupBy("row", "item", "partition")
        .count()
        .filter(col("count") >= required_matches)
    )
    min_ratio = Fraction(threshold).limit_denominator()
    return (
        candidates_df.join(
            items_df.select("item", "item_id", "size", "shingles"), "item"
        )
        .join(doc_signatures_df.select("row", "known"), "row")
        .withColumn("common", F.size(array_intersect("known", "shingles")).cast("long"))
        .filter(
            col("common") * min_ratio.denominator >= col("size") * min_ratio.numerator
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
            F.max(col("common") / col("size")).alias("containment"),
        )
    )


def _compute_item_signatures(
    benchmark: DataFrame, width: int, multipliers: np.ndarray
) -> DataFrame:
    def compute_signature(text: pa.Scalar) -> Iterator[tuple]:
        shingles = sorted_distinct(_hash_normalized_shingles(text, width))
        if size := len(shingles):
            partition = size.bit_length()
            keys = _compute_minhashes(shingles, multipliers) + partition
            yield partition, size, shingles.view(np.int64), keys.view(np.int64)

    schema = "partition int, size long, shingles array<long>, keys array<long>"
    return flat_map_last_column(
        benchmark.distinct(), compute_signature, schema
    ).withColumn("item", monotonically_increasing_id())


def _compute_document_signatures(
    texts: DataFrame,
    width: int,
    multipliers: np.ndarray,
    windows: dict[int, int],
    bloom: np.ndarray,
) -> DataFrame:
    """Compute each document's shingles and window MinHashes, keeping only Bloom filter hits."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def compute_signature(text: pa.Scalar) -> Iterator[tuple]:
        shingles = _hash_normalized_shingles(text, width)
        hits = _probe_bloom_filter(shingles, bloom_broadcast.value)
        if not len(hits):
            return
        keys = []
        for partition, window in windows.items():
            for window_hits in np.split(
                hits, np.flatnonzero(np.diff(hits // window)) + 1
            ):
                start = window_hits[0] // window * window
                signature = _compute_minhashes(
                    shingles[start : start + window], multipliers
                )
                may_match = signature == _compute_minhashes(
                    shingles[window_hits], multipliers
                )
                keys.append(signature[may_match] + partition)
        output_arrays = shingles[hits], np.concatenate(keys)
        yield tuple(sorted_distinct(values).view(np.int64) for values in output_arrays)

    return flat_map_last_column(
        texts, compute_signature, "known array<long>, keys array<long>"
    )


def _hash_normalized_shingles(text: pa.Scalar, width: int) -> np.ndarray:
    return shingle_hashes((text.as_py() or b"").translate(_ALPHANUMERIC_TABLE), width)


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    batches = (
        shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        for start in starts
    )
    return reduce(np.minimum, (batch.min(axis=0) for batch in batches))


def _build_bloom_filter(items_df: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a Bloom filter of all item shingles in Spark and collect it as 64-bit words."""
    num_bits = min(max(num_shingles, 1) * _BLOOM_BITS_PER_SHINGLE, _MAX_FILTER_BITS)
    low = col("shingle").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("shingle", 32)
    bit_indices = array(
        *((low + probe * high) % num_bits for probe in range(_BLOOM_NUM_HASHES))
    )
    nonzero_words = (
        items_df.select(explode("shingles").alias("shingle"))
        .select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(shingles: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    positions = np.arange(len(shingles))
    for probe in range(_BLOOM_NUM_HASHES):
        if not len(positions):
            break
        candidates = shingles[positions]
        bit_indices = ((candidates & 0xFFFFFFFF) + probe * (candidates >> 32)) % (
            64 * len(bloom)
        )
        positions = positions[(bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    return positions
