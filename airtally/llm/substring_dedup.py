"""Deduplicate lines or paragraphs across the corpus by hash.

Whole-line matching misses a passage pasted into the middle of a line. The sentences of each line
or paragraph are therefore hashed too, and removed individually when the enclosing unit is kept.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from airtally.llm.corpus import Corpus
from airtally.llm.expressions import max_preceding_ends, let, text_between
from airtally.llm.staging import stage, staged
from airtally.llm.tasks import flat_map_last_column

# Each pattern matches a unit and its trailing line breaks. Paragraphs are separated by empty lines.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]++\n?"),
    "paragraph": re.compile(r"(?:[^\r\n]++\r?\n?)++[\r\n]*+"),
}

_SENTENCE_PATTERN = re.compile(r"(?:[^.!?。]++|[.!?](?!\s))*+[.!?。]?\s*+")
_IGNORED_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    sentences: bool = True,
    min_bytes: int = 30,
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines or paragraphs, and optionally ``sentences``, keeping the first occurrence.

    Units are normalised by lowercasing and stripping ASCII punctuation and whitespace, except that
    punctuation-only units are compared on their punctuation. Whole lines and paragraphs are
    compared at any length, and blank ones are kept. Sentences under ``min_bytes`` after
    normalisation often repeat by chance, so they are only removed as part of a longer unit.

    Occurrences are ordered by ``rank_col`` (if given), id, text and position, with null ranks and
    ids last. Among duplicate rows, exactly one keeps its units.

    Returns every row with its deduplicated text, ``removed_chars``, and ``removed``: for each
    removed unit, its ``start`` and ``end`` in the original text (in code points, including trailing
    whitespace) and the ``kept_id`` and ``kept_start`` of its first occurrence. Null and empty texts
    are unchanged. Other columns are preserved unless they collide with an output column. Empty
    input produces empty output.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_PATTERNS)}")
    corpus = Corpus.of(
        docs, id=id_col, text=text_col, rank=rank_col or id_col
    ).numbered()
    units = flat_map_last_column(
        corpus.rows.select("rank", "row", "id", "text"),
        partial(
            _split_into_units,
            pattern=UNIT_PATTERNS[unit],
            sentences=sentences,
            least=max(min_bytes, 1),
        ),
        "start int, end int, digest binary",
    )
    removed_spans = coalesce("removed", array())
    remaining_text = array_join(text_between(col("text"), removed_spans), "")
    return corpus.result(
        corpus.rows.join(_find_duplicate_units(units), "row", "left"),
        {
            text_col: when(col("text").isNotNull(), remaining_text),
            "removed_chars": aggregate(
                removed_spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "removed": removed_spans,
        },
    )


def _split_into_units(
    text: pa.Scalar, pattern: re.Pattern, sentences: bool, least: int
) -> Iterator[tuple]:
    """Yield ``(start, end, digest)`` for each line or paragraph and, optionally, its sentences.

    Each sentence of ``least`` or more normalised bytes is emitted both on its own and together
    with any short sentences that follow it.
    """
    for match in pattern.finditer(text.as_py() or ""):
        body = match[0].rstrip("\r\n")
        parts = _SENTENCE_PATTERN.findall(body)[:-1] if sentences else [body]
        normalised_parts = [
            part.lower().encode().translate(None, _IGNORED_BYTES) for part in parts
        ]
        normalised_unit = b"".join(normalised_parts) or b"".join(body.encode().split())
        if not normalised_unit:
            continue
        yield *match.span(), xxh3_128_digest(normalised_unit)

        offsets = list(accumulate(map(len, parts), initial=match.start()))
        long_indices = [
            index
            for index, sentence in enumerate(normalised_parts)
            if len(sentence) >= least
        ]
        for start, next_start in zip(long_indices, [*long_indices[1:], len(parts)]):
            for end in {start + 1, next_start}:
                if len(part := b"".join(normalised_parts[start:end])) < len(
                    normalised_unit
                ):
                    yield offsets[start], offsets[end], xxh3_128_digest(part)


@staged
def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the spans to remove per row. Only digests and offsets are shuffled, never the text."""
    units = stage(units)
    duplicate_digests = units.groupBy("digest").count().filter(col("count") > 1)
    occurrences = stage(units.join(stage(duplicate_digests), "digest", "semi"))
    occurrence_key = struct(
        isnull("rank").alias("unranked"), "rank", "row", "start", "id"
    )
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(occurrence_key).alias("kept")
    )
    removed_span = struct(
        "start",
        "end",
        col("kept.id").alias("kept_id"),
        col("kept.start").alias("kept_start"),
    )
    sortable_span = struct("start", -col("end"), removed_span.alias("removal"))
    return (
        occurrences.join(stage(first_occurrences), "digest")
        .filter("row != kept.row OR start != kept.start")
        .groupBy("row")
        .agg(sort_array(collect_list(sortable_span))["removal"].alias("removed"))
        .withColumn("removed", let(col("removed"), _drop_nested_spans))
    )


def _drop_nested_spans(spans: Column) -> Column:
    return array_compact(
        zip_with(
            spans,
            max_preceding_ends(spans),
            lambda span, max_prev_end: when(span["end"] > max_prev_end, span),
        )
    )
