"""Helpers for running NumPy code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

_ROW_BATCH_SIZE = 256

# 2**64 divided by the golden ratio, the standard odd multiplier for mixing 64-bit hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flat_map_last_column(
    df: DataFrame, func: Callable[[pa.Scalar], Iterable[tuple]], fields_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the last column, replacing it with the columns in ``fields_ddl``."""
    *passthrough_cols, input_col = df.columns
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(fields_ddl)])
    output_types = to_arrow_schema(schema).types[len(passthrough_cols) :]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                values = enumerate(chunk[input_col])
                if output_rows := [
                    (i, *result) for i, value in values for result in func(value)
                ]:
                    row_indices, *columns = zip(*output_rows)
                    passthrough = [
                        chunk[name].take(pa.array(row_indices))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        [*passthrough, *map(pa.array, columns, output_types)],
                        names=schema.names,
                    )

    return df.mapInArrow(expand_batches, schema)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash per ``width``-word shingle, in order. Shorter texts form one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on short hash arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_translation_table(should_keep: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII bytes failing ``should_keep`` to spaces."""
    return bytes(
        byte if byte > 127 or should_keep(bytes([byte])) else ord(" ")
        for byte in range(256)
    )
