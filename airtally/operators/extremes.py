"""Map-side pruning of rows that cannot be the earliest or latest for their key."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def prune_intermediate_rows(
    df: DataFrame, key: str, time: str, rows_at_once: int = 1 << 20
) -> DataFrame:
    """Drop a row if its task has seen both an earlier and a later row with the same key.

    For aggregations over structs, such as ``greatest_row``, Spark sorts each task's entire input.
    Pruning first leaves little to sort, buffers about ``rows_at_once`` rows and supports streaming.
    All rows tied for a key's earliest or latest time are kept. Keys and times must not be null.
    """
    prune = partial(_prune_batches, key=key, time=time, rows_at_once=rows_at_once)
    return df.mapInArrow(prune, df.schema)


def _prune_batches(
    batches: Iterator[pa.RecordBatch], key: str, time: str, rows_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows_at_once:
            buffer = [_keep_earliest_and_latest(pa.concat_batches(buffer), key, time)]
            if 2 * len(buffer[0]) > rows_at_once:
                yield buffer.pop()
    if buffer:
        yield _keep_earliest_and_latest(pa.concat_batches(buffer), key, time)


def _keep_earliest_and_latest(
    batch: pa.RecordBatch, key: str, time: str
) -> pa.RecordBatch:
    group_ids = batch[key].dictionary_encode().indices.to_numpy()
    times = batch[time].cast(pa.int64()).to_numpy()
    earliest, latest = (
        np.full(group_ids.max() + 1, bound) for bound in (times.max(), times.min())
    )
    np.minimum.at(earliest, group_ids, times)
    np.maximum.at(latest, group_ids, times)
    return batch.filter(
        pa.array((times == earliest[group_ids]) | (times == latest[group_ids]))
    )
