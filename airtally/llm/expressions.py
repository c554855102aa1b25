"""Column expressions for text processing. Each runs in O(n log n) for a text of length n."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them."""
    # Predicate pushdown inlines a projection's expressions into the filter, but not a generator's.
    return df.withColumns(columns).select(*df.columns, inline(array(struct(*columns))))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    # Replacing and splitting on literal characters is twice as fast as a regular expression.
    normalized = coalesce(text, lit(""))
    for char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(char), lit(" "))
    return array_remove(split(normalized, " "), "")


def digest(value: Column) -> Column:
    """Return the first 128 bits of the value's SHA-256 hash as binary."""
    return unhex(substring(sha2(value, 256), 1, 32))


def indexes(values: Column) -> Column:
    """Return the zero-based indexes of an array."""
    return transform(values, lambda _, index: index)


def descending_powers_of_two(limit: Column) -> Column:
    """Return the powers of two from the largest not exceeding ``limit`` down to 1."""
    exponents = sequence(F.length(F.bin(limit)) - 1, lit(0))
    return transform(exponents, lambda power: call_function("shiftleft", lit(1), power))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative numbers by stride doubling."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    return let(
        values,
        lambda arr: aggregate(descending_powers_of_two(size(arr)), arr, apply_stride),
    )


def match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as structs of ``start``, ``end`` and ``value``.

    Offsets are in code points, and ``end`` is exclusive.
    """

    def build_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            matches,
            coalesce(prefix_scan(lengths), array()),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def max_preceding_ends(spans: Column) -> Column:
    """For each of the sorted spans, return the maximum end offset of the preceding spans."""
    return F.slice(
        array_prepend(prefix_scan(spans["end"], greatest), lit(0)), 1, size(spans)
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) for constant-time indexing."""
    return encode(text, "UTF-32")


def gaps_between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(start, end)`` to the gaps before, between and after the spans.

    Spans must be sorted and non-overlapping.
    """
    starts = array_prepend(spans["end"], lit(0))
    return zip_with(starts, array_append(spans["start"], length), extract)


def text_between(text: Column, spans: Column) -> Column:
    """Return the substrings outside the given sorted, non-overlapping code point spans."""

    def extract_gaps(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            gap_bytes = substring(encoded, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return gaps_between(spans, F.length(text), decode_slice)

    return when(size(spans) > 0, let(encode_utf32(text), extract_gaps)).otherwise(
        array(text)
    )
