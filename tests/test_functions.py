"""Boundary-value tests for column expressions."""

import math

from pyspark.sql.functions import array, explode
from pytest import approx

from airtally.config import DEFAULTS
from airtally.functions import bands, measures, periods, text
from tests.worlds import at


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def test_variety_bands(spark):
    cases = {
        -1.0: "One Category",
        0.25: "One Category",
        0.5: "Mostly One Category",
        0.75 + 1e-15: "Moderate Variety",
        0.76: "Very Variety",
        None: "Unknown",
    }
    band = bands.variety_band("x", DEFAULTS.variety_edges)
    assert evaluate(spark, "double", cases, band) == list(cases.values())


def test_shooter_bands(spark):
    cases = {
        0.0: "never_played_shooter",
        0.00005: None,
        1 / 10_000: "nonshooter1to20",
        37 / 185: "enthusiast_2050",
        0.5: "enthusiast_2050",
        0.51: "shooter50plus",
    }
    band = bands.shooter_band("x", DEFAULTS.shooter_edges)
    assert evaluate(spark, "double", cases, band) == list(cases.values())


def test_whole_hours_truncate_toward_zero(spark):
    hours = measures.whole_hours("x", 6)
    assert evaluate(spark, "long", [11, 12, -5, -7, None], hours) == [1, 2, 0, -1, None]


def test_inverse_cv(spark):
    groups = [[10.0, 30.0], [0.1] * 7, [5.0], [0.0, 0.0], [-1.0, -1.0]]
    df = spark.createDataFrame(list(enumerate(groups)), "position int, x array<double>")
    grouped = df.withColumn("x", explode("x")).groupBy("position")
    actual = [row[1] for row in sorted(grouped.agg(measures.inverse_cv("x")).collect())]
    assert actual == [approx(math.sqrt(2)), math.inf, None, None, None]


def test_local_time_skips_an_hour_at_dst_start(spark):
    timestamps = [
        at("2024-03-10 09:59:59.9"),
        at("2024-03-10 10:00"),
        at("2024-03-11 07:00"),
    ]
    weekday_and_hour = array(*periods.local_weekday_and_hour("x", DEFAULTS.timezone))
    assert evaluate(spark, "timestamp", timestamps, weekday_and_hour) == [
        [7, 1],
        [7, 3],
        [1, 0],
    ]


def test_utc_day_floors_pre_epoch_timestamps(spark):
    [day] = evaluate(
        spark, "timestamp", [at("1969-12-31 23:59:59.5")], periods.utc_day("x")
    )
    assert str(day) == "1969-12-31"


def test_normalization_and_tokenization_of_non_ascii_text(spark):
    assert evaluate(spark, "string", [" ÉA\t "], text.normalize_name("x")) == ["Éa\t"]
    assert evaluate(spark, "string", ["É: A-2 ゾ"], text.normalize_title("x")) == ["a2"]
    assert evaluate(spark, "string", ["É: A-2 ゾ a"], text.words("x")) == [
        ["é", "a", "2", "ゾ"]
    ]
