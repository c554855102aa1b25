"""Tests common to all operators: name collisions, row numbers, empty input and staging cleanup."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import asc, greatest, length, lit

from airtally.llm import queries
from airtally.llm.corpus import Corpus, add_row_numbers
from airtally.llm.staging import stage, staged
from tests.llm.samples import DOCUMENTS_SCHEMA

NATIVE_QUERIES = [
    queries.similar_lines,
    queries.quality_verdicts,
    queries.personal_data,
    queries.source_mix,
]
OTHER_QUERIES = [
    queries.repeated_lines,
    queries.benchmark_contamination,
    queries.repeated_spans,
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.language_predictions,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": "item_id long, text string",
        "pages": "page_id long, url string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{table}.parquet")
    return data_dir


@pytest.mark.parametrize("query", NATIVE_QUERIES + OTHER_QUERIES)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, typical, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, typical.with_name("sf0.001")).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_result_replaces_existing_column_case_insensitively(spark):
    df = spark.sql("SELECT 1 AS Kept, 'x' AS text, 2 AS twin, 3 AS twin")
    corpus = Corpus.of(df, text="text")
    result = corpus.result(corpus.rows, {"kept": lit(True), "size": length("text")})
    assert result.columns == ["kept", "text", "twin", "twin", "size"]
    assert tuple(result.first()) == (True, "x", 2, 3, 1)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="no column body"):
        Corpus.of(spark.range(1), text="body")


def test_row_numbers_are_consecutive_across_partitions_with_skew(spark, spark_settings):
    skewed = spark.range(900).select(greatest("id", lit(600)).alias("value"))
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = (
            add_row_numbers(skewed, asc("value")).select("row", "value").collect()
        )
    assert sorted(numbered) == [(row, max(row, 600)) for row in range(900)]


def test_staged_function_deletes_intermediate_files(spark):
    intermediate_files = []

    @staged
    def duplicate_rows(df):
        df = stage(df)
        intermediate_files.extend(df.inputFiles())
        return df.union(df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )
