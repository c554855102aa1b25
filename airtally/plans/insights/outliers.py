"""Iterative outlier removal, which catches spikes masked by larger outliers."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, pandas_udf, sort_array, struct

from airtally.config import DEFAULTS, Config
from airtally.functions.nulls import not_null
from airtally.operators.quantiles import viewer_histogram
from airtally.sources.inputs import Source, open_inputs


def repeated_outlier_trim(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's audience metrics after trimming by Tukey fences until convergence.

    ``rounds`` counts the iterations that removed outliers. Each iteration recomputes the fences
    from the channel's viewer histogram rather than its samples, so it needs no additional shuffle.
    """
    multiplier = config.fence_multiplier

    def trim_outliers(
        viewers: np.ndarray, counts: np.ndarray
    ) -> tuple[int, int, int, float, int]:
        total, rounds = counts.sum(), 0
        while True:
            cum_counts = np.cumsum(counts)
            positions = (cum_counts[-1] - 1) * np.array([0.25, 0.75])
            lower = viewers[
                np.searchsorted(cum_counts, np.floor(positions), side="right")
            ]
            upper = viewers[
                np.searchsorted(cum_counts, np.ceil(positions), side="right")
            ]
            p25, p75 = lower + (upper - lower) * (positions - np.floor(positions))
            margin = multiplier * (p75 - p25)
            is_inlier = (viewers >= p25 - margin) & (viewers <= p75 + margin)
            if is_inlier.all() or not is_inlier.any():
                return (
                    total,
                    cum_counts[-1],
                    rounds,
                    np.average(viewers, weights=counts),
                    viewers[-1],
                )
            viewers = viewers[is_inlier]
            counts = counts[is_inlier]
            rounds = rounds + 1

    @pandas_udf("samples long, kept long, rounds int, clean_acv double, max_kept long")
    def trim_udf(viewers: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(trim_outliers, viewers, counts))

    polls = open_inputs(spark, source).samples_within(config.local_window)
    return (
        viewer_histogram(polls.where(not_null("channel_id")), ["channel_id"])
        .groupBy("channel_id")
        .agg(sort_array(collect_list(struct("viewers", "samples"))).alias("histogram"))
        .select(
            "channel_id",
            trim_udf("histogram.viewers", "histogram.samples").alias("trimmed"),
        )
        .select("channel_id", "trimmed.*")
    )
