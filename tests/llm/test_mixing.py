import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from airtally.llm.mixing import (
    compute_budget_thresholds,
    mix_sources,
    assign_cyclic_weights,
)
from airtally.llm.queries import read_table, source_mix, build_standard_mix
from tests.llm.brute_force import source_targets, words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
)


def assert_standard_mix(rows, sources):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row, source in zip(rows, sources, strict=True):
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = source_targets(
        source_sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5
    )
    for row, source in zip(rows, sources):
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert abs(sampled_sizes[source] - row.target) <= max_doc_sizes[source] / 2


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = ["tiny"] * 2 + ["small"] * 20 + ["large"] * 70 + ["unweighted"] * 8
    docs = make_documents(spark, ["w " * 10] * 100, sources=sources)
    rows = mix_sources(docs, {"tiny": 1, "small": 1, "large": 1, "absent": 9}).collect()
    expected = {"tiny": 40, "small": 400, "large": 560, "unweighted": 0}
    assert {row.source: row.target for row in rows} == expected
    assert {
        name: sum(r.taken for r in rows if r.source == name) for name in expected
    } == expected


def test_smaller_budgets_yield_subsets_and_oversized_budget_selects_all(spark):
    docs = make_documents(spark, ["w " * (1 + index % 7) for index in range(300)])
    empty_sample, small_sample, large_sample, full_sample = (
        [
            row.copies
            for row in collect_sorted_by_id(mix_sources(docs, {"web": 1}, budget_ratio))
        ]
        for budget_ratio in (0, 0.3, 0.6, 5)
    )
    assert (set(empty_sample), set(full_sample)) == ({0}, {2})
    assert small_sample != large_sample and all(
        a <= b for a, b in zip(small_sample, large_sample)
    )


def test_histogram_refinement_matches_sort_based_thresholds(spark):
    rng = random.Random(0)
    # Consecutive draws stay in the same histogram bucket until the last refinement level.
    draws = sorted(
        {*range(-40, 40), *(rng.randrange(-(2**63), 2**63) for _ in range(200))}
    )
    sizes = [rng.randint(1, 9) for _ in draws]
    budgets = [0.0, *(rng.uniform(0, sum(sizes)) for _ in range(25))]
    rows = [("k", draw, size) for draw, size in zip(draws, sizes)]
    thresholds_df = compute_budget_thresholds(
        spark.createDataFrame(rows, ["key", "draw", "size"]),
        spark.createDataFrame([("k", budget) for budget in budgets], ["key", "budget"]),
    )
    assert sorted(thresholds_df.collect()) == [
        next(
            ("k", budget, draw, cumulative_size - budget <= size / 2)
            for draw, size, cumulative_size in zip(draws, sizes, accumulate(sizes))
            if cumulative_size > budget
        )
        for budget in sorted(budgets)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "\uffff", "a", "B", "", "a"]
    weights = assign_cyclic_weights(
        make_documents(spark, [""] * 7, sources=sources), (3, 1, 2)
    )
    assert dict(weights.collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "\uffff": 3,
        "😀": 1,
        None: 2,
    }


def test_identical_rows_are_partially_upsampled(spark):
    duplicates_df = spark.createDataFrame(
        [(1, "a b", "web")] * 200, ["doc_id", "text", "source"]
    )
    assert Counter(
        row.copies for row in build_standard_mix(duplicates_df).collect()
    ) == {1: 100, 2: 100}


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    rows, repartitioned_rows = (
        collect_edge_case_results(build_standard_mix(df))
        for df in (docs, docs.repartition(3))
    )
    assert [row.size for row in rows] == [len(words(text)) for text in EDGE_CASE_TEXTS]
    assert_standard_mix(rows, [row.source for row in rows])
    assert Counter((r.doc_id, r.taken) for r in rows) == Counter(
        (r.doc_id, r.taken) for r in repartitioned_rows
    )


def test_query_meets_source_targets(spark, typical):
    docs = collect_sorted_by_id(read_table(spark, typical, "documents"))
    rows = collect_sorted_by_id(source_mix(spark, typical))
    assert [row.size for row in rows] == [len(words(doc.text)) for doc in docs]
    assert_standard_mix(rows, [doc.source for doc in docs])
