"""Bounded edit distance as a column expression: Hyyrö's (2003) banded bit-vector algorithm.

Only diagonals within ``max_edits`` of the main diagonal affect the result, so one long encodes a
whole column of the distance matrix, and each character costs a few bitwise operations.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    concat,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from airtally.llm.expressions import descending_powers_of_two, encode_utf32, let

# The band of 2 * edits + 1 diagonals and a carry bit must fit into a signed long.
MAX_EDITS = 30

_BYTES_PER_CHAR = 4
_SENTINEL_CHAR = b"\xff" * _BYTES_PER_CHAR


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    pair = array(encode_utf32(left), encode_utf32(right))
    pair = let(pair, lambda texts: _strip_common_affix(texts, leading=True))
    pair = let(pair, lambda texts: _strip_common_affix(texts, leading=False))
    return let(
        pair, lambda texts: _banded_distance(texts[0], texts[1], max_edits) <= max_edits
    )


def _strip_common_affix(pair: Column, leading: bool) -> Column:
    """Strip the common prefix (if ``leading``) or suffix from both texts using binary search."""
    min_length = least(length(pair[0]), length(pair[1]))

    def extend_match(matched: Column, step_chars: Column) -> Column:
        step = _BYTES_PER_CHAR * step_chars
        pos = matched + 1 if leading else -(matched + step)
        is_match = substring(pair[0], pos, step) == substring(pair[1], pos, step)
        return when(
            (matched + step <= min_length) & is_match, matched + step
        ).otherwise(matched)

    def strip_affix(affix_len: Column) -> Column:
        start = affix_len + 1 if leading else lit(1)
        return transform(
            pair, lambda text: substring(text, start, length(text) - affix_len)
        )

    return let(
        aggregate(
            descending_powers_of_two(_bytes_to_char_count(min_length)),
            lit(0),
            extend_match,
        ),
        strip_affix,
    )


def _banded_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``, otherwise some value above that."""
    target_chars = _bytes_to_char_count(length(target))
    length_diff = _bytes_to_char_count(length(source)) - target_chars
    band_mask = (1 << (2 * max_edits + 1)) - 1
    # Select the diagonal that ends in the matrix's last cell. Its values are non-decreasing.
    diagonal_mask = call_function(
        "shiftleft", lit(1).cast("long"), length_diff + max_edits
    )

    # Bit vectors use the paper's notation: vp and vn mark vertical deltas of +1 and -1,
    # hp marks horizontal deltas of +1, and d0 marks diagonal deltas of 0.
    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            vp.alias("rising"), vn.alias("falling"), distance.alias("distance")
        )

    def advance_state(state: Column, match_mask: Column) -> Column:
        vp, vn = state["rising"], state["falling"]

        def shift_band(d0: Column) -> Column:
            hp = _bitwise_or_all(vn, bitwise_not(_bitwise_or_all(d0, vp)))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                _bitwise_or_all(
                    d0.bitwiseAND(vp), bitwise_not(_bitwise_or_all(d0_shifted, hp))
                ).bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + (d0.bitwiseAND(diagonal_mask) == 0).cast("int"),
            )

        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        return let(
            _bitwise_or_all(carry_bits, match_mask, vn).bitwiseAND(band_mask),
            shift_band,
        )

    def compute_distance(padded_source: Column) -> Column:
        def process_char(state: Column, pos: Column) -> Column:
            char = substring(target, pos, _BYTES_PER_CHAR)
            char_matches = (
                substring(padded_source, pos + _BYTES_PER_CHAR * bit, _BYTES_PER_CHAR)
                == char
                for bit in range(2 * max_edits + 1)
            )
            match_mask = _bitwise_or_all(
                *(
                    is_match.cast("long") * (1 << bit)
                    for bit, is_match in enumerate(char_matches)
                )
            )
            next_state = let(match_mask, lambda mask: advance_state(state, mask))
            return when(state["distance"] > max_edits, state).otherwise(next_state)

        initial_vp = lit(band_mask >> max_edits << max_edits).cast("long")
        initial_state = make_state(
            initial_vp, lit(0).cast("long"), greatest(length_diff, lit(0))
        )
        positions = sequence(lit(1), length(target), lit(_BYTES_PER_CHAR))
        return aggregate(positions, initial_state, process_char)["distance"]

    can_short_circuit = (target_chars == 0) | (F.abs(length_diff) > max_edits)
    edit_distance = let(
        concat(lit(_SENTINEL_CHAR * max_edits), source), compute_distance
    )
    return when(can_short_circuit, F.abs(length_diff)).otherwise(edit_distance)


def _bytes_to_char_count(num_bytes: Column) -> Column:
    return (num_bytes / _BYTES_PER_CHAR).cast("int")


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
