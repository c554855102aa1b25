from collections import Counter

import pytest

import corpus_pipeline
from airtally.llm.staging import stage
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose("one id", 30)
FOOTER = "All rights reserved by the authors of this page"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a benchmark and a corpus where documents 0-19 are clean and the rest each trigger a stage."""
    texts = [
        f"{generate_prose(0, 150)}\n{FOOTER}",
        *(generate_prose(seed, 150) for seed in range(1, 20)),
        generate_prose(20, 150).upper().replace(" ", "!! "),
        f"{FOOTER}s.\n{generate_prose(21, 150)}",
        generate_prose(1, 150),
        f"{generate_prose(2, 150)} and a few more words",
        f"{generate_prose(24, 150)} {BENCHMARK_ITEM}",
    ]
    path = tmp_path_factory.mktemp("corpus")
    make_documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    benchmark = spark.createDataFrame([(0, BENCHMARK_ITEM)], ["item_id", "text"])
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_its_target_document(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(step(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            [row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()]
        )
    assert dropped_ids == [[20], [22], [23], [24]]
    assert collect_sorted_by_id(docs)[-1] == (
        21,
        generate_prose(21, 150),
        "en",
        "web",
        len(generate_prose(21, 150)),
    )


def test_removes_short_duplicate_lines_and_drops_only_emptied_documents(spark, folder):
    docs = make_documents(
        spark, [f"Share\n{FOOTER}", "Hello\nShare", "Share\n", f"Bye\n{FOOTER}"]
    )
    rows = collect_sorted_by_id(corpus_pipeline.drop_similar_lines(spark, docs, folder))
    assert [(r.doc_id, r.text, r.n_chars) for r in rows[1:]] == [
        (1, "Hello", 5),
        (3, "Bye", 3),
    ]


def test_pipeline_upsamples_half_of_retained_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in rows if row.epoch == 1) == [*range(20), 21]
    assert Counter(row.epoch for row in rows) in ({1: 21, 2: 10}, {1: 21, 2: 11})


@pytest.mark.parametrize(
    "step, dropped",
    [
        (corpus_pipeline.keep_prose, [1, 2, 3, None]),
        (corpus_pipeline.drop_similar_lines, [4, None]),
        (corpus_pipeline.drop_near_duplicates, [4, None]),
        (corpus_pipeline.drop_contaminated, [5]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, folder, step, dropped):
    conflicting_names = (
        "kept",
        "n_lines",
        "is_first",
        "contaminated",
        *CONFLICTING_COLUMNS[4:],
    )
    docs = make_edge_case_documents(spark).withColumnsRenamed(
        dict(zip(CONFLICTING_COLUMNS, conflicting_names))
    )
    result_df = step(spark, docs, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert all(row[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS for row in rows)
    assert Counter(r.doc_id for r in rows) + Counter(dropped) == Counter(
        r[0] for r in EDGE_CASE_ROWS
    )


def test_mix_stage_handles_edge_case_rows(spark, folder):
    rows = corpus_pipeline.mix(spark, make_edge_case_documents(spark), folder).collect()
    assert {row.place for row in rows} == {0, 4, 5, 6, 7, 8, 9, 11}
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_all_stages_handle_empty_input(spark, folder):
    docs = make_documents(spark, [])
    for _, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, folder))
    assert docs.collect() == []
