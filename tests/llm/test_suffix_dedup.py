import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.queries import read_table, repeated_spans
from airtally.llm.suffix_array import build_lcp_array, build_suffix_array
from airtally.llm.suffix_dedup import remove_repeated_spans
from tests.llm.brute_force import find_duplicate_passages, remove_duplicate_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)


def extract_results(rows):
    return [(row.kept_bytes, row.removed) for row in rows]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=120),
    st.integers(1, 130),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_brute_force(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *lcp_lengths]


def test_min_match_length_is_exact_and_matches_do_not_span_documents(spark):
    a, b, c, d = (generate_prose(seed, 200)[:400] for seed in "abcd")
    texts = [
        *(f"<{a}>", f"[{a}]"),
        *(f"<{b[:399]}>", f"[{b[:399]}]"),
        *(c[:200], c[200:], c),
        *("x" * 400, "y" * 401),
        *(f"ä{d}ä", f"Ĥ{d}ö"),
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(make_documents(spark, texts)))
    assert [row.text for row in rows] == ["<>", "[]", *texts[2:8], "", "", ""]
    assert rows[-1].kept_bytes == b"\xc4\xb6"
    assert extract_results(rows) == remove_duplicate_bytes(texts, 400)


@pytest.mark.parametrize("window, shard_pieces", [(1, 256), (9, 256), (60, 2)])
def test_near_duplicates_and_periodic_texts_match_brute_force_with_shard_skew(
    spark, window, shard_pieces
):
    rng = random.Random(window)
    passage = generate_prose("shared", 40, "de")
    texts = [
        *(
            "".join(apply_random_edits(rng, passage, rng.randint(0, 4), "xyz"))
            for _ in range(30)
        ),
        *(
            f"{generate_prose(seed, 15)}{passage[:90]}{generate_prose(-seed, 15)}"
            for seed in range(1, 30)
        ),
        *(
            generate_prose(period, 30, "fr")[:period] * (2 + 70 // period)
            for period in range(1, 70, 3)
        ),
        *("".join(rng.choices("ab", k=size)) for size in range(0, 90, 5)),
    ]
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), window, shard_pieces)
    )
    assert extract_results(rows) == remove_duplicate_bytes(texts, window)


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(
        remove_repeated_spans(make_edge_case_documents(spark))
    )
    assert extract_results(rows) == remove_duplicate_bytes(EDGE_CASE_TEXTS, 400)
    assert [(row.text, row.n_bytes) for row in rows[1:3]] == [(None, 0), ("", 0)]
    assert rows[4].text == rows[5].text == ""


def test_duplicate_passage_over_fifty_short_words_is_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n}" for n in range(51 - (prefix == "b"))) for prefix in "äb"
    )
    texts = [
        f"one {over_limit} two",
        f"{over_limit}\nthree",
        f"one {at_limit} two",
        f"four {at_limit} five",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(repeated_spans(spark, tmp_path))
    n_passage_bytes = len(over_limit.encode())
    assert [(row.n_passages, row.n_passage_bytes) for row in rows] == [
        (1, n_passage_bytes)
    ] * 2 + [(0, 0)] * 2
    assert [row.kept_sha256 for row in rows] == [
        sha256(t.encode()).hexdigest() for t in texts
    ]


@pytest.mark.parametrize("width, shard_pieces", [(2, 256), (12, 2)])
def test_passages_match_brute_force_with_shard_skew(spark, width, shard_pieces):
    rng = random.Random(width)
    passage = generate_prose("shared", 70, "ru").split()
    long_text = generate_prose("long", 140_000)
    texts = [
        *(
            " ".join(
                apply_random_edits(rng, passage, rng.randint(0, 4), ["x", "", "\n"])
            )
            for _ in range(30)
        ),
        *(
            f"{generate_prose(period, period, 'fr')}\t" * (2 + 20 // period)
            for period in range(1, 20, 2)
        ),
        *("".join(rng.choices("ab  \v", k=size)) for size in range(0, 90, 5)),
        *(long_text, long_text[-300:], None, " \r\n", "alone", "alone"),
    ]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(
        remove_repeated_spans(docs, shard_pieces=shard_pieces, passage_words=width)
    )
    assert [row.passages for row in rows] == find_duplicate_passages(texts, width)
    assert extract_results(rows) == remove_duplicate_bytes(texts, 400)


def test_query_matches_brute_force(spark, typical):
    data_dir = typical.with_name("sf0.001")
    docs = collect_sorted_by_id(read_table(spark, data_dir, "documents"))
    expected = [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (kept_bytes, removed_spans) in zip(
            docs, remove_duplicate_bytes([d.text for d in docs], 400)
        )
        for n_bytes in [len(doc.text.encode())]
    ]
    expected = [
        (*row, len(passage_spans), sum(end - start for start, end in passage_spans))
        for row, passage_spans in zip(
            expected, find_duplicate_passages([d.text for d in docs], 51)
        )
    ]
    assert collect_sorted_by_id(repeated_spans(spark, data_dir)) == expected
