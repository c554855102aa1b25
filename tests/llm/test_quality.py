import math
import random

import pytest
from pyspark.sql.functions import lit

from airtally.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from airtally.llm.queries import quality_verdicts, read_table
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)


def extract_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_jensen_shannon_distance_for_identical_overlapping_and_disjoint_distributions(
    spark,
):
    pairs = [
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(lit, pair)) for pair in pairs)
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, math.sqrt(1.5 - 0.75 * math.log2(3)), 1]
    )


def test_base_rules_at_threshold_boundaries(spark):
    rng = random.Random(0)
    unique_words = [f"w{index}" for index in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["a"] * 50,
        unique_words + ["a"] * 51,
    ]
    random_texts = (
        "".join(rng.choices("ab#|😀\xa0 \n\n\t\v\f\r", k=size)) for size in range(150)
    )
    texts = [*map(" ".join, boundary_cases), *random_texts]
    rows = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, texts), profiles=[])
    )
    assert [row.reason for row in rows[:4]] == ["too_short", None, None, "repetitive"]
    assert all(row.kept != row.base_failed for row in rows)
    assert [extract_metrics(row) for row in rows] == [
        compute_quality_metrics(text) for text in texts
    ]


def test_rejects_language_profile_outliers_unless_too_short_to_score(spark):
    keywords = [
        word for word in generate_prose("keywords", 400).split() if len(word) > 3
    ]
    # Synthetic texts, deliberately corrupted for this test.
    cases = [
        (generate_prose(0, 200).upper(), "en", "odd_characters"),
        (generate_prose(1, 200).replace(" ", "### "), None, "odd_characters"),
        (" ".join(keywords[:150]), "en", "odd_words"),
        (" ".join(keywords[:149]), "en", None),
        (generate_prose("mislabelled", 200, "de"), "en", None),
        (generate_prose("unlabelled", 200, "de"), None, None),
        (generate_prose("no profile", 200, "ru"), "ru", None),
        *(
            (generate_prose(seed, 200, lang), lang, None)
            for seed in range(20)
            for lang in ("en", "de")
        ),
    ]
    texts, langs, expected_reasons = zip(*cases)
    docs = make_documents(spark, texts, langs)
    rows = collect_sorted_by_id(evaluate_quality(docs))
    assert tuple(row.reason for row in rows) == expected_reasons
    assert (rows[3].word_distance, rows[4].profile) == (None, "de")
    with pytest.raises(ValueError, match="more than 1 languages"):
        build_language_profiles(docs, max_languages=1)


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(evaluate_quality(make_edge_case_documents(spark)))
    assert [extract_metrics(row) for row in rows] == [
        compute_quality_metrics(text) for text in EDGE_CASE_TEXTS
    ]
    assert [row.place for row in rows if not row.kept] == [1, 2, 3, 10]


def test_query_matches_brute_force_metrics_and_agrees_with_labels(spark, typical):
    rows = collect_sorted_by_id(quality_verdicts(spark, typical))
    docs = collect_sorted_by_id(read_table(spark, typical, "documents"))
    assert [extract_metrics(row) for row in rows] == [
        compute_quality_metrics(doc.text) for doc in docs
    ]

    kept_by_doc_id = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = [
        row
        for row in read_table(spark, typical, "labels").collect()
        if row.doc_id in kept_by_doc_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_doc_id[row.doc_id] for row in labels if row.quality == quality]
        for quality in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
