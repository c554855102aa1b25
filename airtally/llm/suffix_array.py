"""Build the suffix array of a single task's shard by two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are sorted by their first ``depth`` bytes, zero-padded past the end of the text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Most suffixes differ in their first _HEAD bytes, which are compared as a single integer.
# Ties are compared _STRIDE bytes at a time.
_HEAD, _STRIDE = 8, 64
_BYTE_PLACE_VALUES = 256 ** np.arange(_HEAD, dtype=np.uint64)
_TIE_BATCH_SIZE = 512


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a non-empty byte array's suffixes in sorted order.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They go at the
    end of their first byte's bucket, and one scan over the buckets induces the position of each
    L-type suffix from its successor.
    """
    is_s_type = _s_type_mask(text)
    s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)

    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    s_starts = bucket_ends - np.bincount(text[s_suffixes], minlength=256)
    suffix_array = np.empty(len(text), np.int64)
    _append_to_buckets(suffix_array, s_starts.copy(), s_suffixes, text)

    def induce(successors: np.ndarray) -> None:
        predecessors = successors[successors > 0] - 1
        _append_to_buckets(
            suffix_array, next_free, predecessors[~is_s_type[predecessors]], text
        )

    next_free = bucket_ends - bucket_sizes
    induce(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # A run of identical bytes appends to the bucket currently being scanned.
        while scan_start < (scan_end := next_free[byte]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[s_starts[byte] : bucket_ends[byte]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefixes(text, depth)
    sort_keys = _prefix_sort_keys(text)[suffix_array]
    lcp = np.append(
        0,
        _HEAD
        - _BYTE_PLACE_VALUES.searchsorted(sort_keys[1:] ^ sort_keys[:-1], "right"),
    )
    tied = np.flatnonzero(lcp == _HEAD)
    boundaries = [*range(_HEAD, depth, _STRIDE), depth]
    for start, end in zip(boundaries, boundaries[1:]):
        mismatches = (
            prefixes[suffix_array[tied], start:end]
            != prefixes[suffix_array[tied - 1], start:end]
        )
        first_mismatch = mismatches.argmax(axis=1)
        still_tied = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[tied] = np.where(still_tied, end, start + first_mismatch)
        tied = tied[still_tied]
    return np.minimum(lcp, depth)


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    sort_keys = _prefix_sort_keys(text)
    suffixes = suffixes[sort_keys[suffixes].argsort()]
    equals_next = np.diff(sort_keys[suffixes]) == 0
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    # Break ties in small batches so the copied prefixes fit in the CPU cache.
    prefixes = _prefixes(text, depth)
    tied_keys = sort_keys[suffixes[tied]]
    for batch in np.split(
        tied, tied_keys.searchsorted(tied_keys[_TIE_BATCH_SIZE::_TIE_BATCH_SIZE])
    ):
        strings = prefixes[suffixes[batch]].view(f"S{depth}").ravel()
        suffixes[batch] = suffixes[batch[strings.argsort(kind="stable")]]
    return suffixes


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose first byte is smaller than the next differing byte."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([text, np.zeros(depth - 1, np.uint8)]), depth
    )


def _prefix_sort_keys(text: np.ndarray) -> np.ndarray:
    return _prefixes(text, _HEAD).view(">u8")[:, 0].astype(np.uint64)


def _append_to_buckets(
    suffix_array: np.ndarray,
    next_free: np.ndarray,
    suffixes: np.ndarray,
    text: np.ndarray,
) -> None:
    """Append suffixes to their buckets in the given order, advancing ``next_free`` in place."""
    if not len(suffixes):
        return
    first_bytes = text[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    next_free += counts
    positions = (next_free - counts.cumsum()).repeat(counts) + np.arange(len(suffixes))
    suffix_array[positions] = suffixes[first_bytes.argsort(kind="stable")]
