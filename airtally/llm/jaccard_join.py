"""Exact Jaccard self-join on word shingles by a size-aware overlap join (Deng, Tao and Li, 2018).

Two sets are linked if their similarity meets the threshold. With shingles sorted by ascending
frequency, linked sets share at least two shingles in their prefixes (prefix filtering). Candidates
are generated by enumerating two-element subsets of the prefix for small sets, and by scanning the
inverted index of single shingles for large sets. The size boundary minimizes the total cost.

Identical sets are deduplicated before the join. Sets on the same long posting list are grouped
into blocks, and the index stores blocks, so a cluster of near-duplicates produces a few block pairs
instead of a row per document pair. Each block pair is verified with one matrix multiplication, and
the task emits only a spanning forest and link counts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from airtally.llm.corpus import Corpus, join_with_bitmap_filter
from airtally.llm.staging import stage, staged
from airtally.llm.tasks import flat_map_last_column, shingle_hashes, sorted_distinct
from airtally.operators.components import connected_components
from airtally.operators.groups import with_group_totals

_BLOCK_SETS = 128
_BLOCK_SHINGLES = 1 << 15

# A block id's high bits hold its size class (bit length of the set size), so ids sort by class.
_CLASS_SHIFT = 56

# Pruning samples shingles at this multiple of the fraction allowed to be missing (1 - threshold).
_PRUNING_MARGIN = Fraction(9, 4)


def find_jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    boundary: int | None = None,
    block_sets: int = _BLOCK_SETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` consecutive
    words, or all words of a shorter text, represented by a 64-bit hash. ``threshold`` must be
    greater than 0.5. ``boundary`` is the minimum size of a large set, rounded down to a power of
    two, and is chosen by cost if omitted. Neither it nor ``block_sets`` affects the result.

    Returns every row with ``n_shingles``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``is_first``, which is true
    for one row per component: the first ordered by id (nulls last), then text. Texts that are null
    or have no words are never linked; other duplicate rows link to each other. Other columns pass
    through unless they share a name with an output column. Empty input returns an empty result.
    """
    min_similarity = _threshold_to_fraction(threshold)
    corpus = Corpus.of(docs, id=id_col, text=text_col).numbered()
    groups = _compute_groups(corpus.rows, min_similarity, width, boundary, block_sets)
    return corpus.result(
        corpus.rows.join(groups, "row"),
        {
            "n_shingles": col("size"),
            "n_links": coalesce("links", lit(0)),
            "component_id": coalesce("first_id", "id"),
            "is_first": coalesce("first_row", "row") == col("row"),
        },
    )


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the rows that ``find_jaccard_groups`` marks ``is_first``.

    Rows are returned unchanged, and most are not shuffled.
    """
    min_similarity = _threshold_to_fraction(threshold)
    corpus = Corpus.of(docs, id=id_col, text=text_col).numbered()
    duplicates = _compute_groups(
        corpus.rows, min_similarity, width, None, _BLOCK_SETS
    ).filter("row != first_row")
    flagged = join_with_bitmap_filter(corpus.rows, duplicates, "row", "left")
    return corpus.result(flagged.filter("first_row IS NULL"), {})


def cheapest_boundary(
    subset_costs: dict[int, float], scan_costs: dict[int, float]
) -> int:
    """Return the size class at which switching from subset enumeration to scanning is cheapest.

    Each argument maps a size class to its cost in rows under that strategy.
    """
    classes = sorted({*subset_costs, *scan_costs})

    def total_cost(boundary: int) -> float:
        return sum(
            (subset_costs if c < boundary else scan_costs).get(c, 0) for c in classes
        )

    return min([0, *(size_class + 1 for size_class in classes)], key=total_cost)


def _threshold_to_fraction(threshold: float) -> Fraction:
    # A threshold above 0.5 guarantees that distinct linked sets share at least two shingles.
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    return Fraction(threshold).limit_denominator()


@staged
def _compute_groups(
    rows: DataFrame, share: Fraction, width: int, boundary: int | None, block_sets: int
) -> DataFrame:
    texts = rows.select("row", col("text").cast("binary").alias("text"))
    sizes = _compute_set_sizes(texts, share, width)
    row_sets = stage(
        _build_shingle_sets(
            join_with_bitmap_filter(texts, sizes.filter("may_link"), "row", "semi"),
            width,
        )
    )
    sets = stage(
        row_sets.groupBy("digest").agg(
            F.min("row").alias("set"), count("*").alias("copies")
        )
    )
    distinct_sets = sets.join(
        row_sets.select(col("row").alias("set"), "shingles"), "set"
    )
    links = _find_links(distinct_sets.drop("digest"), share, boundary, block_sets)

    components = connected_components(sets.select("set"), links.select("set", "leader"))
    id_lookup = rows.select(col("row").alias("first_row"), col("id").alias("first_id"))
    set_groups = (
        sets.join(components.selectExpr("node AS set", "component AS first_row"), "set")
        .join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .withColumn("links", coalesce("links", lit(0)) + col("copies") - 1)
        .join(id_lookup, "first_row")
    )
    row_groups = row_sets.select("row", "digest").join(stage(set_groups), "digest")
    return sizes.join(row_groups, "row", "left").select(
        "row", "size", "links", "first_row", "first_id"
    )


@staged
def _compute_set_sizes(texts: DataFrame, share: Fraction, width: int) -> DataFrame:
    """Compute each row's shingle set ``size`` and ``may_link`` flag.

    ``may_link`` is false if the set is empty or too many of its shingles occur in no other row.
    A sketch of the lowest hashes is enough to prune most rows, at a fraction of the shuffle cost.
    The remaining rows are processed with their full sets.
    """
    max_hash = int(min(_PRUNING_MARGIN * (1 - share), 1) * (2**64 - 1))

    def build_sketch(text: pa.Scalar) -> Iterator[tuple]:
        shingles = _shingle_set(text, width)
        yield len(shingles), shingles[shingles <= max_hash].view(np.int64)

    sketches = stage(
        flat_map_last_column(texts, build_sketch, "size long, lowest array<long>")
    )
    unshared_counts = (
        sketches.select("row", explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("row")
        .agg(count("*").alias("unshared"))
    )
    may_link = coalesce("unshared", lit(0)) <= _max_missing_shingles(col("size"), share)
    return sketches.join(unshared_counts, "row", "left").select(
        "row", "size", ((col("size") > 0) & may_link).alias("may_link")
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def build_full_set(text: pa.Scalar) -> Iterator[tuple]:
        shingles = _shingle_set(text, width)
        yield xxh3_128_digest(shingles), shingles.view(np.int64)

    return flat_map_last_column(
        texts, build_full_set, "digest binary, shingles array<long>"
    )


def _shingle_set(text: pa.Scalar, width: int) -> np.ndarray:
    return sorted_distinct(shingle_hashes((text.as_py() or b"").lower(), width))


def _max_missing_shingles(size: Column, share: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a linked set."""
    scaled_missing = size * (share.denominator - share.numerator)
    return call_function("div", scaled_missing, lit(share.denominator))


@staged
def _find_links(
    sets: DataFrame, share: Fraction, boundary: int | None, block_sets: int
) -> DataFrame:
    """Return one row per block pair and linked ``set``.

    ``leader`` is the set's component representative within the pair; ``links`` is its link count.
    """
    sets = _sort_shingles_by_frequency(sets, share)
    prefixes = _build_block_prefixes(sets, share, block_sets)
    set_struct = struct("set", "size", "copies", "shingles")
    blocks = stage(
        sets.join(prefixes.select("set", "block"), "set")
        .groupBy("block")
        .agg(collect_list(set_struct).alias("sets"))
    )
    partner_sets = when(col("partner") != col("block"), col("partners"))
    tiles = (
        _find_candidate_blocks(prefixes, share, boundary)
        .join(blocks, "block")
        .join(blocks.toDF("partner", "partners"), "partner")
        .select(struct("sets", partner_sets.alias("partners")).alias("tile"))
    )
    return flat_map_last_column(
        tiles,
        partial(_verify_candidates, share=share),
        "set long, leader long, links long",
    )


@staged
def _sort_shingles_by_frequency(sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep each set's shared ``shingles``, rarest first, and drop sets with too few to link."""
    sets = stage(sets.withColumn("size", F.size("shingles").cast("long")))
    postings = sets.select("set", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        postings.join(stage(shared_shingles), "shingle")
        .groupBy("set")
        .agg(sorted_shingles.alias("shingles"))
        .join(sets.drop("shingles"), "set")
        .filter(
            col("size") - F.size("shingles")
            <= _max_missing_shingles(col("size"), share)
        )
    )


@staged
def _build_block_prefixes(
    sets: DataFrame, share: Fraction, block_sets: int
) -> DataFrame:
    """Return each set's ``block`` and the ``prefix`` shingles that also occur in another prefix."""
    # Shingles unique to a set are the rarest, so they occupy the first positions of its prefix.
    prefix_len = (
        _max_missing_shingles(col("size"), share)
        + 2
        - (col("size") - F.size("shingles"))
    )
    prefix = F.slice("shingles", 1, prefix_len.cast("int"))
    postings = stage(sets.select("set", "size", explode(prefix).alias("shingle")))
    prefixes = stage(
        with_group_totals(postings, ["shingle"], listed=count("*"))
        .filter(col("listed") > 1)
        .groupBy("set", "size")
        .agg(
            sort_array(collect_list("shingle")).alias("prefix"),
            F.max(struct("listed", "shingle"))["shingle"].alias("home"),
        )
        .filter(F.size("prefix") >= 2)
        .withColumn("size_class", length(F.bin("size")).cast("long"))
    )
    load = greatest(col("size") / _BLOCK_SHINGLES, lit(1 / block_sets))
    with_block_counts = with_group_totals(
        prefixes, ["home", "size_class"], blocks=ceil(F.sum(load))
    )
    block_hash = xxhash64("home", pmod(xxhash64("set"), "blocks"))
    block_id = shiftleft("size_class", _CLASS_SHIFT) + shiftrightunsigned(
        block_hash, 64 - _CLASS_SHIFT
    )
    return with_block_counts.select("set", "size", "prefix", block_id.alias("block"))


@staged
def _find_candidate_blocks(
    prefixes: DataFrame, share: Fraction, boundary: int | None
) -> DataFrame:
    """Find (``block``, ``partner``) pairs that share two prefix shingles, including self-pairs."""
    shingle_index = _build_inverted_index(prefixes, col("prefix"))
    size_class = (
        _choose_size_class(prefixes, shingle_index)
        if boundary is None
        else boundary.bit_length()
    )
    is_large = col("block") >= size_class << _CLASS_SHIFT
    subset_index = _build_inverted_index(
        prefixes.filter(~is_large), _shingle_pairs(col("prefix"))
    )
    return _probe_inverted_index(
        shingle_index.filter(is_large), shingle_index, share, at_least=2
    ).union(_probe_inverted_index(subset_index, subset_index, share, at_least=1))


def _build_inverted_index(prefixes: DataFrame, keys: Column) -> DataFrame:
    return stage(
        prefixes.select("block", "size", explode(keys).alias("key"))
        .groupBy("key", "block")
        .agg(
            count("*").alias("sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def _shingle_pairs(prefix: Column) -> Column:
    def hash_pairs_ending_with(second: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, 1, index), lambda first: xxhash64(first, second)
        )

    return flatten(transform(prefix, hash_pairs_ending_with))


def _choose_size_class(prefixes: DataFrame, inverted_index: DataFrame) -> int:
    def sum_by_class(rows: DataFrame, cost: Column) -> dict[int, float]:
        return dict(
            rows.groupBy(shiftright("block", _CLASS_SHIFT)).agg(F.sum(cost)).collect()
        )

    prefix_len = F.size("prefix").cast("double")
    scan_costs = with_group_totals(
        inverted_index, ["key"], scanned=count("*").cast("double")
    )
    return cheapest_boundary(
        sum_by_class(prefixes, prefix_len * (prefix_len - 1) / 2),
        sum_by_class(scan_costs, col("scanned")),
    )


def _probe_inverted_index(
    probes: DataFrame, inverted_index: DataFrame, share: Fraction, at_least: int
) -> DataFrame:
    def passes_size_filter(smaller_alias: str, larger_alias: str) -> Column:
        scaled_max_size = col(f"{smaller_alias}.largest") * share.denominator
        return scaled_max_size >= col(f"{larger_alias}.smallest") * share.numerator

    return (
        probes.alias("own")
        .join(inverted_index.alias("other"), "key")
        .filter("other.block < own.block OR other.block = own.block AND own.sets > 1")
        .filter(passes_size_filter("own", "other") & passes_size_filter("other", "own"))
        .groupBy(col("own.block").alias("block"), col("other.block").alias("partner"))
        .count()
        .filter(col("count") >= at_least)
        .drop("count")
    )


def _verify_candidates(tile: pa.StructScalar, share: Fraction) -> Iterator[tuple]:
    """Check exact Jaccard similarity across two blocks, or within a block if it has no partner."""
    left_sets = tile["sets"].values
    right_sets = tile["partners"].values
    sets = (
        left_sets if right_sets is None else pa.concat_arrays([left_sets, right_sets])
    )
    ids, sizes, copies = (
        sets.field(name).to_numpy() for name in ("set", "size", "copies")
    )

    shingles = sets.field("shingles")
    vocabulary, col_indexes = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(sets), len(vocabulary)), bool)
    incidence[
        np.repeat(np.arange(len(sets)), shingles.value_lengths().to_numpy()),
        col_indexes,
    ] = True
    incidence = incidence[:, np.bincount(col_indexes) > 1].astype(float)
    overlap = (incidence @ incidence.T).astype(np.int64)

    join_sides = (
        np.arange(len(sets))
        if right_sets is None
        else np.arange(len(sets)) < len(left_sets)
    )
    adjacency = (
        overlap * share.denominator
        >= (sizes[:, None] + sizes - overlap) * share.numerator
    )
    adjacency &= join_sides[:, None] != join_sides
    labels = ids
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    has_links = adjacency.any(axis=1)
    return zip(
        ids[has_links].tolist(),
        labels[has_links].tolist(),
        (adjacency @ copies)[has_links].tolist(),
    )
