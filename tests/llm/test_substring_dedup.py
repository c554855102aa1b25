import pytest

from airtally.llm.queries import read_table, repeated_lines
from airtally.llm.substring_dedup import remove_repeated_units
from tests.llm.brute_force import remove_duplicate_units
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)

LINE = "Ünits are compared after normalising them"


def extract_result(row):
    return row.text, [(span.start, span.end) for span in row.removed]


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    unnormalised_line = "  ÜNITS, are   compared after -- normalising them!\r"
    texts = [
        f"😀\n{LINE}\nshort\n{LINE}",
        f"😀😀\n\n{unnormalised_line}\n\ufeffshort\nshort",
    ]
    first, second = collect_sorted_by_id(
        remove_repeated_units(make_documents(spark, texts))
    )
    assert (first.text, first.removed) == (f"😀\n{LINE}\nshort\n", [(50, 91, 0, 2)])
    assert second.text == "😀😀\n\n\ufeffshort\n"
    assert second.removed == [(4, 56, 0, 2), (63, 68, 0, 44)]
    assert (first.removed_chars, second.removed_chars) == (41, 57)


@pytest.mark.parametrize("unit, gap", [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_short_duplicate_licence_line_from_later_document(spark, unit, gap):
    licence = "All rights reserved."
    texts = [f"One{gap}{licence}", f"{licence}{gap}Two", f"Three. {licence}"]
    rows = collect_sorted_by_id(
        remove_repeated_units(make_documents(spark, texts), unit)
    )
    assert [row.text for row in rows] == [texts[0], "Two", texts[2]]
    assert rows[1].removed == [(0, len(licence + gap), 0, len("One" + gap))]


def test_punctuation_only_lines_match_on_same_symbols_and_blank_lines_are_preserved(
    spark,
):
    texts = ["* * *\n \t\n\r\n---", "}\n \t\n***\r\n\r\n---"]
    rows = collect_sorted_by_id(remove_repeated_units(make_documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "}\n \t\n\r\n"]


def test_paragraph_dedup_ignores_line_wrapping_and_orders_by_rank_before_id(spark):
    wrapped = LINE.replace(" after ", "\r\nafter ")
    texts = [LINE, f"{wrapped}\n\n\nrest", f"intro\n\n{LINE}", f"{LINE}\nand more"]
    docs = make_documents(spark, texts, sources=[None, "web", "books", "web"])
    rows = collect_sorted_by_id(
        remove_repeated_units(docs, unit="paragraph", rank_col="source")
    )
    assert [row.text for row in rows] == ["", "rest", *texts[2:]]


def test_sentence_dedup_removes_duplicate_passage_within_line(spark):
    first, second, third, fourth = (
        f"{generate_prose(seed, 12)}. " for seed in range(4)
    )
    docs = make_documents(
        spark,
        [f"{first}No. {second}{third}", f"No. {fourth}{first}No. {second}Yes.\nend"],
    )
    assert (
        collect_sorted_by_id(remove_repeated_units(docs))[1].text
        == f"No. {fourth}Yes.\nend"
    )
    assert (
        collect_sorted_by_id(remove_repeated_units(docs, sentences=False))[1].removed
        == []
    )


def test_handles_edge_case_rows(spark):
    actual = [
        extract_result(row)
        for row in collect_edge_case_results(
            remove_repeated_units(make_edge_case_documents(spark))
        )
    ]
    actual[4:6] = sorted(actual[4:6], reverse=True)
    assert actual == remove_duplicate_units(EDGE_CASE_TEXTS)


def test_query_matches_brute_force(spark, typical):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, typical, "documents"))
    ]
    actual = [
        extract_result(row)
        for row in collect_sorted_by_id(repeated_lines(spark, typical))
    ]
    assert actual == remove_duplicate_units(texts)
