import random

import pytest
from pyspark.sql.functions import array, col, explode, expr, length, posexplode, split

from airtally.llm.edit_distance import within_edit_distance
from airtally.llm.line_dedup import remove_similar_lines
from airtally.llm.queries import read_table, similar_lines
from tests.llm.brute_force import edit_distance, similar_line_numbers
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    collect_edge_case_results,
)


def test_bit_parallel_edit_distance_matches_dynamic_programming(spark):
    rng = random.Random(0)
    bounds = (0, 1, 2, 3, 7)
    pairs = []
    for _ in range(1500):
        alphabet = rng.choice(["ab", "aé😀\0\ufeff", "abcdefgh"])
        text = rng.choices(alphabet, k=rng.randint(0, 24))
        pairs.append(
            (
                "".join(text),
                "".join(apply_random_edits(rng, text, rng.randint(0, 9), alphabet)),
            )
        )
    checks = (within_edit_distance(col("a"), col("b"), bound) for bound in bounds)
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", array(*checks)
    )
    for a, b, actual in result_df.collect():
        assert actual == [edit_distance(a, b) <= bound for bound in bounds], (a, b)


def test_removes_near_duplicates_of_earlier_lines_including_removed_lines(spark):
    original = "There is a line of some length"
    two_edits = "Thxre is a lne of some length"
    four_edits = "yhxre is a ln of some length"
    three_edits = "There is a line of some len"
    texts = [
        f"{original}\nshort\n\n{two_edits}",
        f"short\n{four_edits}\n{three_edits}\n",
        original,
    ]
    rows = collect_sorted_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == [
        f"{original}\nshort\n",
        f"{three_edits}\n",
        "",
    ]
    assert [(row.n_lines, row.removed_lines) for row in rows] == [
        (3, [3]),
        (3, [0, 1]),
        (1, [0]),
    ]


def test_removes_short_lines_only_on_exact_match(spark):
    texts = ["Read more\n\n \nPage 1\nRead more\n*", "Read more\n\n \nPage 2\n*"]
    rows = collect_sorted_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == ["Read more\n\n \nPage 1\n*", "\n \nPage 2"]
    assert [(row.n_lines, row.removed_lines) for row in rows] == [(4, [4]), (3, [0, 4])]


@pytest.mark.parametrize(
    "max_edits, tile_lines", [(0, 256), (1, 3), (2, 256), (2, 4), (3, 256)]
)
def test_near_duplicates_and_shared_prefixes_match_brute_force_with_bucket_skew(
    spark, max_edits, tile_lines
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcé😀", k=rng.randint(2, 16))) for _ in range(12)
    ]
    lines = [
        *(
            "".join(
                apply_random_edits(
                    rng, rng.choice(base_lines), rng.randint(0, 4), "abc"
                )
            )
            for _ in range(180)
        ),
        *(
            "Posted by user " + "".join(rng.choices("wxyz", k=rng.randint(5, 8)))
            for _ in range(60)
        ),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = collect_sorted_by_id(
        remove_similar_lines(make_documents(spark, texts), max_edits, 4, tile_lines)
    )
    assert [row.removed_lines for row in rows] == similar_line_numbers(
        texts, max_edits, 4
    )


def test_handles_edge_case_rows(spark):
    texts = [
        row.text
        for row in collect_edge_case_results(
            remove_similar_lines(make_edge_case_documents(spark))
        )
    ]
    texts[4:6] = sorted(texts[4:6], reverse=True)
    changed_texts = {
        index: text
        for index, text in enumerate(texts)
        if text != EDGE_CASE_TEXTS[index]
    }
    assert changed_texts == {5: "", 8: EDGE_CASE_TEXTS[8].partition("\n")[0], 11: ""}


def test_very_long_lines_with_edits_at_both_ends(spark):
    line = EDGE_CASE_TEXTS[8].partition("\n")[0]
    rows = collect_sorted_by_id(
        remove_similar_lines(
            make_documents(spark, [line, f"<{line[:-1]}", f"[[{line}]"])
        )
    )
    assert [row.removed_lines for row in rows] == [[], [0], []]


def test_query_matches_all_pairs_comparison(spark, typical):
    data_dir = typical.with_name("sf0.001")
    lines_df = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", posexplode(split("text", "\n")).alias("number", "line"))
        .filter((length("line") >= 20) | col("line").rlike(r"\S"))
    )
    join_condition = """(b.doc_id, b.number) < (a.doc_id, a.number) AND (
        a.line = b.line
        OR least(length(a.line), length(b.line)) >= 20 AND levenshtein(a.line, b.line, 2) >= 0
    )"""
    expected_df = (
        lines_df.alias("a")
        .join(lines_df.alias("b"), expr(join_condition), "semi")
        .drop("line")
    )
    actual_df = similar_lines(spark, data_dir).select(
        "doc_id", explode("removed_lines")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
