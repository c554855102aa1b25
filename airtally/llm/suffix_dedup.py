"""Corpus-wide exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit in one task, so windows (substrings of the minimum
length) are sharded such that equal windows are co-located. The shard key is the window's anchor,
or minimizer: the minimum hash of its shorter substrings. Adjacent windows usually share an anchor
and are grouped into one piece of text. Pieces with a unique anchor contain no duplicates, so their
text is never shuffled. Identical pieces are sorted only once, weighted by their count.

Skewed anchors, which have too many distinct pieces for one shard, are recursively repartitioned
using longer anchors. At the last level an anchor covers the whole window and is shared only by
identical pieces, so shard size is always bounded.

Repeated passages with a minimum word count are found by the same search over word bigram tokens.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from airtally.llm.corpus import Corpus, join_with_bitmap_filter
from airtally.llm.expressions import gaps_between, let, with_columns_no_inline
from airtally.llm.staging import stage, staged
from airtally.llm.suffix_array import build_lcp_array, build_suffix_array
from airtally.llm.tasks import HASH_MULTIPLIER, flat_map_last_column
from airtally.operators.groups import with_group_totals

_WINDOW_BATCH_SIZE = 1 << 17
_SHARD_BYTES = 1 << 17

# Factor by which the number of candidate anchors per window shrinks at each recursion level.
_NARROWING = 18

_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


class _Tokens(NamedTuple):
    """A tokenized text: the code and byte offsets of each token."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


_Tokenizer = Callable[[bytes], _Tokens]


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_pieces: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the input.

    Texts are compared as UTF-8 bytes, and substrings never span documents. All occurrences are
    removed, including overlapping ones and those within a single text, so the result does not
    depend on ids or tie-breaking. Duplicate rows count as repeats of each other. ``shard_pieces``
    caps the number of pieces a task sorts per anchor and does not affect the result.

    Returns every row with ``n_bytes``, ``removed`` (merged spans as ``start`` and ``end`` byte
    offsets) and ``kept_bytes``. The text column holds the kept bytes without partial UTF-8
    characters. Null text is treated as empty and stays null. Other columns pass through unless
    they collide with an output column, and empty input produces empty output.

    A duplicated passage of many short words can still be under ``min_bytes``. If ``passage_words``
    is set, the ``passages`` column lists the merged byte spans of the input covered by a sequence
    of that many whole words with an exact byte match elsewhere. Words are delimited by ASCII
    whitespace. These spans do not affect what is removed.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    corpus = Corpus.of(docs, id=id_col, text=text_col).numbered()
    data = coalesce("text", lit("")).cast("binary")
    texts = corpus.rows.select("row", lit(1), data).toDF("key", "copies", "data")

    def find_spans(split: _Tokenizer, window: int, output_col: str) -> DataFrame:
        choices = window - window // 4
        return _find_repeated_runs(texts, split, window, choices, shard_pieces).toDF(
            "row", output_col
        )

    spans = find_spans(_tokenize_bytes, min_bytes, "removed")
    extra_cols = {}
    if passage_words is not None:
        spans = stage(
            spans.join(
                find_spans(_tokenize_bigrams, passage_words - 1, "passages"),
                "row",
                "full",
            )
        )
        extra_cols["passages"] = coalesce("passages", array())
    joined = join_with_bitmap_filter(corpus.rows, spans, "row", "left")

    removed = coalesce("removed", array())
    gaps = gaps_between(
        removed,
        length("data"),
        lambda start, end: substring("data", start + 1, end - start).cast("string"),
    )
    utf8_gaps = transform(gaps, lambda gap: btrim(make_valid_utf8(gap), lit("\ufffd")))
    return corpus.result(
        with_columns_no_inline(joined, data=data),
        {
            text_col: when(size(removed) > 0, array_join(utf8_gaps, "")).otherwise(
                col("text")
            ),
            "n_bytes": length("data").cast("long"),
            "removed": removed,
            "kept_bytes": array_join(gaps, "").cast("binary"),
            **extra_cols,
        },
    )


def _tokenize_bytes(data: bytes) -> _Tokens:
    boundaries = np.arange(len(data) + 1, dtype=np.int32)
    return _Tokens(np.frombuffer(data, np.uint8), boundaries[:-1], boundaries[1:])


def _tokenize_bigrams(data: bytes) -> _Tokens:
    """Tokenize into 64-bit hashes of word bigrams, including the whitespace between the words."""
    in_word = np.frombuffer(
        (b" " + data + b" ").translate(_NON_WHITESPACE_TABLE), np.uint8
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[:-2:2], boundaries[3::2]
    if not len(starts):
        return _Tokens(np.empty(0, np.uint64), starts, ends)
    # Hash each word or separator by mixing every byte with its relative position and summing.
    positions = np.arange(boundaries[0], boundaries[-1]) - boundaries[:-1].repeat(
        boundaries[1:] - boundaries[:-1]
    )
    mixed = (
        (positions + 1) << 8
        | np.frombuffer(data, np.uint8)[boundaries[0] : boundaries[-1]]
    ).view("u8")
    for shift in (32, 29, 32):
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> shift
    hashes = np.add.reduceat(mixed, boundaries[:-1] - boundaries[0])
    return _Tokens(
        _combine_hashes(_combine_hashes(hashes[:-2:2], hashes[1::2]), hashes[2::2]),
        starts,
        ends,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_after(index: Column) -> Column:
        return coalesce(
            get(spans, index)["end"] < get(spans, index + 1)["start"], lit(True)
        )

    return zip_with(
        F.filter(spans["start"], lambda _, index: has_gap_after(index - 1)),
        F.filter(spans["end"], lambda _, index: has_gap_after(index)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


@staged
def _find_repeated_runs(
    texts: DataFrame, split: _Tokenizer, window: int, choices: int, shard_pieces: int
) -> DataFrame:
    """Return, per ``key``, the maximal byte ``runs`` of ``data`` covered by repeated windows.

    Each row represents ``copies`` identical texts. A window is ``window`` tokens as produced by
    ``split``, and its anchor is the minimum hash of ``choices`` candidate substrings.
    """
    occurrences = _pieces_with_shared_anchors(texts, split, window, choices)
    pieces = _deduplicate_pieces(occurrences, texts)
    is_skewed = (col("crowd") > shard_pieces) & lit(choices > 1)
    search_shards = partial(_search_shards, split=split, window=window)
    matches = (
        pieces.filter(~is_skewed)
        .groupBy("anchor")
        .agg(collect_list(struct("digest", "copies", "data")).alias("pieces"))
        .select("pieces")
        .mapInArrow(search_shards, "key binary, start int, end int")
    )
    skewed_pieces = pieces.filter(is_skewed).select(
        col("digest").alias("key"), "copies", "data"
    )
    if not skewed_pieces.isEmpty():
        next_choices = max(choices // _NARROWING, 1)
        skewed_runs = _find_repeated_runs(
            skewed_pieces, split, window, next_choices, shard_pieces
        )
        matches = matches.union(skewed_runs.select("key", inline("runs")))
    span = expr("struct(offset + start AS start, offset + end AS end)")
    return (
        occurrences.join(stage(matches.toDF("digest", "start", "end")), "digest")
        .groupBy("key")
        .agg(let(sort_array(collect_list(span)), _merge_spans).alias("runs"))
    )


@staged
def _pieces_with_shared_anchors(
    texts: DataFrame, split: _Tokenizer, window: int, choices: int
) -> DataFrame:
    split_text = partial(
        _split_into_pieces, split=split, window=window, choices=choices
    )
    fields_ddl = "offset int, length int, anchor long, recurs boolean, digest binary"
    occurrences = stage(flat_map_last_column(texts, split_text, fields_ddl))
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return occurrences.join(
        stage(shared_anchors.select("anchor")), "anchor", "semi"
    ).drop("recurs")


@staged
def _deduplicate_pieces(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct pieces with their bytes, copy count and pieces per anchor (``crowd``)."""
    distinct_pieces = places.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "offset")).alias("place")
    )
    piece_struct = struct(
        "anchor", "digest", "length", "copies", "crowd", "place.offset"
    )
    pieces_by_key = (
        with_group_totals(stage(distinct_pieces), ["anchor"], crowd=count("*"))
        .groupBy(col("place.key").alias("key"))
        .agg(collect_list(piece_struct).alias("pieces"))
    )
    pieces_with_data = transform(
        "pieces",
        lambda piece: piece.withField(
            "data", substring("data", piece["offset"] + 1, piece["length"])
        ),
    )
    return join_with_bitmap_filter(texts, stage(pieces_by_key), "key").select(
        inline(pieces_with_data)
    )


def _split_into_pieces(
    text: pa.Scalar, split: _Tokenizer, window: int, choices: int
) -> Iterator[tuple]:
    """Yield pieces of up to ``choices`` same-anchor windows, flagging anchors that recur nearby."""
    data = text.as_py()
    tokens = split(data)
    for batch_start in range(0, len(tokens.codes) - window + 1, _WINDOW_BATCH_SIZE):
        codes = tokens.codes[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1
        ].astype(np.uint64)
        hashes = (
            _sliding_reduce(codes, window - choices + 1, _combine_hashes)
            * HASH_MULTIPLIER
        ).view(np.int64)
        min_hashes = _sliding_reduce(hashes, choices, np.minimum)
        starts = [0, *(np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1).tolist()]
        anchors = min_hashes[starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        recurring = (
            candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors)
            > 1
        )
        runs = zip(
            starts, [*starts[1:], len(min_hashes)], anchors.tolist(), recurring.tolist()
        )
        for start, end, anchor, recurs in runs:
            for first in range(start, end, choices):
                offset = tokens.starts.item(batch_start + first)
                last = min(first + choices, end) - 1
                piece = data[offset : tokens.ends.item(batch_start + last + window - 1)]
                yield offset, len(piece), anchor, recurs, xxh3_128_digest(piece)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += second
    return mixed


def _search_shards(
    batches: Iterator[pa.RecordBatch], split: _Tokenizer, window: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole anchor groups into shards that fit the CPU cache and search each for repeats."""
    for batch in batches:
        groups = batch["pieces"]
        pieces = groups.flatten()
        sizes = pc.binary_length(pieces.field("data")).to_numpy()
        group_starts = groups.offsets.to_numpy()[:-1] - groups.offsets[0].as_py()
        shard_ids = (np.cumsum(sizes) - sizes)[group_starts] // _SHARD_BYTES
        shard_starts = group_starts[
            np.flatnonzero(np.diff(shard_ids, prepend=-1))
        ].tolist()
        matches = [
            _search_shard(pieces[start:end], split, window)
            for start, end in zip(shard_starts, [*shard_starts[1:], len(pieces)])
        ]
        yield pa.concat_batches(matches)


def _search_shard(
    pieces: pa.StructArray, split: _Tokenizer, window: int
) -> pa.RecordBatch:
    codes, starts, ends = split(b" ".join(pieces.field("data").to_pylist()))
    sizes = pc.binary_length(pieces.field("data")).to_numpy()
    offsets = np.cumsum(sizes + 1) - sizes - 1
    # Exclude windows that cross a piece boundary.
    first_tokens = starts.searchsorted(offsets)
    counts = ends.searchsorted(offsets + sizes, "right") - first_tokens - window + 1
    piece_ids = np.repeat(np.arange(len(pieces)), counts)
    window_starts = (
        np.arange(len(piece_ids))
        + (first_tokens - np.cumsum(counts) + counts)[piece_ids]
    )

    window_ids = _assign_window_ids(codes, window_starts, window)
    is_repeated = (
        np.bincount(window_ids, pieces.field("copies").to_numpy()[piece_ids])[
            window_ids
        ]
        > 1
    )

    continues_run = (
        is_repeated[:-1] & is_repeated[1:] & (piece_ids[:-1] == piece_ids[1:])
    )
    run_starts = np.flatnonzero(is_repeated & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_repeated & ~np.append(continues_run, False))
    return pa.record_batch(
        {
            "key": pieces.field("digest").take(piece_ids[run_starts]),
            "start": (
                starts[window_starts[run_starts]] - offsets[piece_ids[run_starts]]
            ).astype(np.int32),
            "end": (
                ends[window_starts[run_ends] + window - 1]
                - offsets[piece_ids[run_ends]]
            ).astype(np.int32),
        }
    )


def _assign_window_ids(
    codes: np.ndarray, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Assign an id to the window at each token index, shared only by identical windows."""
    if codes.itemsize > 1:
        # A shard has few distinct tokens, so rank-encoding them leaves fewer bytes to sort.
        distinct, ranks = np.unique(codes, return_inverse=True)
        codes = ranks.astype(np.min_scalar_type(len(distinct)))
    text = codes.view(np.uint8)
    suffixes = window_starts * codes.itemsize
    depth = window * codes.itemsize
    suffix_array = build_suffix_array(text, depth)
    suffix_array = suffix_array[np.isin(suffix_array, suffixes, kind="table")]
    window_ids = np.empty(len(text), np.int64)
    window_ids[suffix_array] = np.cumsum(
        build_lcp_array(text, suffix_array, depth) < depth
    )
    return window_ids[suffixes]
