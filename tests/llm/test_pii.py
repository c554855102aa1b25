"""All addresses, numbers and names in these tests are synthetic."""

import random
from hashlib import sha256

from airtally.llm.pii import ENTITY_TYPES, sanitise
from airtally.llm.queries import personal_data, read_table
from tests.llm.brute_force import find_pii_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)


def entity_spans(row):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    ]


def test_entities_are_validated_and_masked(spark):
    cases = {
        "😀 a.b+c@mail.example.com.": "😀 [EMAIL].",
        "a@b.example_c@d.example": "[EMAIL][EMAIL]",
        "0000010.0.0.255 1.2.3.256 1.2.3.99999999999": "[IP] 1.2.3.256 1.2.3.99999999999",
        "4111 1111-1111 1111, 4111111111111112": "[CARD], 4111111111111112",
        "9 4111111111111111": "9 4111111111111111",
        "+1 (555) 555-0100. or +1 555 0100": "[PHONE]. or +1 555 0100",
        "+30569309025904!": "[PHONE]!",
        "10.0.0.1@x.example": "[EMAIL]",
    }
    rows = collect_sorted_by_id(sanitise(make_documents(spark, list(cases))))
    assert [row.text for row in rows] == list(cases.values())
    assert [entity_spans(row) for row in rows] == [
        find_pii_spans(text) for text in cases
    ]


def test_patterns_match_brute_force_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "0",
        "4111",
        "300",
        ".",
        ".",
        "-",
        " ",
        "+",
        "@",
        "a",
        "_",
        "(",
        "é",
        "1.1",
    ]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(600)]
    rows = collect_sorted_by_id(sanitise(make_documents(spark, texts)))
    assert [entity_spans(row) for row in rows] == [
        find_pii_spans(text) for text in texts
    ]
    assert {span.kind for row in rows for span in row.spans} >= set(ENTITY_TYPES)


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    texts = [
        "Quillon the Harbourmaster, once: q@port.example",
        "Ask the harbourmaster Quillon at Q@port.example",
        "Ask the Zoologist at z@zoo.example",
        "Ask the Zoologist at z@zoo.example",
        *(f"Ask at the harvest {generate_prose(seed, 5)}" for seed in range(30)),
    ]
    rows = collect_sorted_by_id(sanitise(make_documents(spark, texts)))
    assert [row.text for row in rows] == [
        "[TERM] the har*, once: [EMAIL]",
        "Ask the har* [TERM] at [EMAIL]",
        *["Ask the Zoologist at [EMAIL]"] * 2,
        *texts[4:],
    ]
    assert [(s.kind, s.start, s.end) for s in rows[0].spans] == [
        *(("term", 0, 7), ("term", 12, 25), ("email", 33, 47))
    ]


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # The entity is in 2 of 32 documents (4 bits). The term is in 4 and discloses 3 of those bits.
    texts = ["xylo 10.0.0.1 one", "xylo 10.0.0.1 two", "xylo", "xylo", *["other"] * 28]
    for threshold, expected in ((0.74, "[TERM] [IP] one"), (0.76, "xylo [IP] one")):
        rows = collect_sorted_by_id(
            sanitise(make_documents(spark, texts), max_disclosure=threshold)
        )
        assert (rows[0].text, rows[2].text) == (expected, "xylo")


def test_handles_long_character_runs_and_many_entities(spark):
    runs = ["a" * 300_000 + "@", "7" * 300_000, "1 " * 150_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    rows = collect_sorted_by_id(sanitise(make_documents(spark, texts)))
    assert [row.text for row in rows] == [*runs, "[EMAIL]", "é [IP] " * 20_000]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).replace(
        EDGE_CASE_TEXTS[4], "at 10.0.0.1", "text"
    )
    texts = [row.text for row in collect_edge_case_results(sanitise(docs))]
    assert texts == [*EDGE_CASE_TEXTS[:4], "at [IP]", "at [IP]", *EDGE_CASE_TEXTS[6:]]


def test_query_matches_brute_force(spark, typical):
    docs = collect_sorted_by_id(read_table(spark, typical, "documents"))
    for row, doc in zip(
        collect_sorted_by_id(personal_data(spark, typical)), docs, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in find_pii_spans(doc.text)]
        expected_counts = (
            sum(span.startswith(entity_type) for span in expected_spans)
            for entity_type in ENTITY_TYPES
        )
        assert row[:6] == (
            doc.doc_id,
            *expected_counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == expected_spans
