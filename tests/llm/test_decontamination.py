import pytest

from airtally.llm import decontamination
from airtally.llm.decontamination import find_benchmark_items, required_minhash_matches
from airtally.llm.queries import benchmark_contamination, read_table
from tests.llm.brute_force import find_contained_items
from tests.llm.samples import (
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_equals_brute_force(rows, texts, items):
    assert [(row.contaminated, row.item_ids, row.containment) for row in rows] == [
        (bool(matches), sorted(matches), max(matches.values(), default=0))
        for matches in find_contained_items(texts, items)
    ]


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_detects_full_truncated_and_fragmented_items_of_varying_size(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    items = [(size, generate_prose(size, size)) for size in (3, 5, 14, 54, 700)]
    short_item = items[2][1].split()
    medium_item = items[3][1].split()
    texts = [
        *(
            f"{generate_prose('before', 900)} {text.upper()}! {generate_prose('after', 900)}"
            for _, text in items
        ),
        " ".join([generate_prose(1, 300), *short_item[:12]]),
        " ".join([generate_prose(2, 300), *short_item[:11]]),
        f" {generate_prose(3, 200)} ".join(
            " ".join(medium_item[pos : pos + 9]) for pos in range(0, 50, 5)
        ),
        items[0][1],
        generate_prose("clean", 500),
    ]
    rows = collect_sorted_by_id(
        find_benchmark_items(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert [row.containment for row in rows] == [0, 1, 1, 1, 1, 0.8, 0, 1, 1, 0]
    assert_equals_brute_force(rows, texts, items)


def test_narrower_size_partition_requires_more_minhash_matches():
    assert (
        required_minhash_matches(0.8, 31, 31, 128)
        > required_minhash_matches(0.8, 16, 31, 128)
        > 1
    )
    with pytest.raises(ValueError, match="too few"):
        required_minhash_matches(0.8, 16, 31, 16)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [(1, generate_prose("first", 20))] * 2 + [
        (None, generate_prose("twice", 20)),
        (2, None),
        (3, ""),
    ]
    rows = collect_edge_case_results(
        find_benchmark_items(
            make_edge_case_documents(spark), make_benchmark(spark, items)
        )
    )
    matches = {row.place: row.item_ids for row in rows if row.contaminated}
    assert matches == {0: [1], 4: [None], 5: [None], 8: [1], 11: [1]}


def test_empty_benchmark_flags_no_documents(spark):
    [row] = find_benchmark_items(
        make_documents(spark, [generate_prose(0, 9)]), make_benchmark(spark, [])
    ).collect()
    assert (row.contaminated, row.item_ids) == (False, [])


def test_query_matches_brute_force(spark, typical):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, typical, "documents"))
    ]
    rows = collect_sorted_by_id(benchmark_contamination(spark, typical))
    assert any(row.contaminated for row in rows)
    assert_equals_brute_force(
        rows, texts, read_table(spark, typical, "benchmark").collect()
    )
