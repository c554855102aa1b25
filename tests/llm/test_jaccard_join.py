import random

import pytest

from airtally.llm.jaccard_join import cheapest_boundary, find_jaccard_groups
from airtally.llm.queries import near_duplicate_groups, read_table
from tests.llm.brute_force import jaccard_components
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)


def extract_results(rows):
    return [(row.n_shingles, row.n_links, row.component_id) for row in rows]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{number}" for number in range(start, end))

    texts = [
        make_text(0, 12),
        make_text(0, 11),
        make_text(1, 12),
        make_text(2, 12),
        "A\tb",
        "a B",
        "É b",
        "é b",
    ]
    assert extract_results(
        collect_sorted_by_id(find_jaccard_groups(make_documents(spark, texts), 0.9, 3))
    ) == [
        *((10, 2, 0), (9, 1, 0), (9, 1, 0), (8, 0, 3)),
        *((1, 1, 4), (1, 1, 4), (1, 0, 6), (1, 0, 7)),
    ]


@pytest.mark.parametrize(
    "threshold, width, boundary, block_sets",
    [
        ("0.9", 3, 0, 128),
        ("0.8", 5, 64, 4),
        ("0.55", 1, 1 << 20, 3),
        ("0.7", 2, None, 1),
    ],
)
def test_groups_match_brute_force_across_sizes_and_boundaries(
    spark, threshold, width, boundary, block_sets
):
    rng = random.Random(width)
    texts = [
        " ".join(
            apply_random_edits(
                rng,
                generate_prose(size, size).split(),
                rng.randint(0, 3),
                ["x", "y", "the"],
            )
        )
        for size in (1, 3, 5, 9, 18, 34, 67, 68, 130)
        for _ in range(25)
    ]
    rng.shuffle(texts)
    groups = find_jaccard_groups(
        make_documents(spark, texts), float(threshold), width, boundary, block_sets
    )
    assert extract_results(collect_sorted_by_id(groups)) == jaccard_components(
        texts, threshold, width
    )


def test_selects_boundary_where_scanning_becomes_cheaper():
    subset_costs = {3: 10, 5: 40, 8: 9_000}
    assert cheapest_boundary(subset_costs, {3: 50, 5: 60, 8: 700}) == 6
    assert cheapest_boundary(subset_costs, {3: 50, 5: 60, 8: 70_000}) == 9
    assert (
        cheapest_boundary(subset_costs, {3: 5, 5: 6, 8: 7})
        == cheapest_boundary({}, {})
        == 0
    )


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(
        find_jaccard_groups(make_edge_case_documents(spark))
    )
    expected = jaccard_components(EDGE_CASE_TEXTS, "0.8", 5)
    assert extract_results(rows) == [
        (n_shingles, n_links, EDGE_CASE_ROWS[root][0])
        for n_shingles, n_links, root in expected
    ]
    assert [row.doc_id for row in rows if not row.is_first] == [4, None]


def test_query_matches_brute_force(spark, typical):
    docs = collect_sorted_by_id(read_table(spark, typical, "documents"))
    expected = jaccard_components([doc.text for doc in docs], "0.9", 3)
    assert extract_results(
        collect_sorted_by_id(near_duplicate_groups(spark, typical))
    ) == [
        (n_shingles, n_links, docs[root].doc_id)
        for n_shingles, n_links, root in expected
    ]
