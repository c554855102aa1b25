import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airtally.llm.language_id import (
    PASSAGE_CHARS,
    CHUNK_BYTES,
    count_phrases,
    split_into_chunks,
    identify_language,
    parsing_automaton,
    sample_languages,
)
from airtally.llm.queries import language_predictions, read_table
from tests.llm.samples import (
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_prose,
)

LANGUAGES = ["de", "en", "fr", "ru"]


def parse_greedy_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize("size", [0, 1, 2, 7, 60, 900])
def test_automaton_finds_longest_matches(size):
    rng = random.Random(size)
    sample = bytes(rng.choices(b"ab\xff", k=size))
    texts = [
        sample,
        *(bytes(rng.choices(b"aabb\xffz", k=k)) for k in (0, 1, 30, 512, 1300)),
    ]
    chunks, text_indices = split_into_chunks(texts)
    counts = np.bincount(
        text_indices, count_phrases(chunks, *parsing_automaton(sample))
    )
    assert counts.tolist() == [
        sum(
            parse_greedy_phrases(text[pos : pos + CHUNK_BYTES], sample)
            for pos in range(0, len(text), CHUNK_BYTES)
        )
        for text in texts
    ]


def test_handles_class_imbalance_duplicates_and_misleading_prefix(spark):
    texts = [
        generate_prose(0, size, lang)
        for size, lang in zip((40, 9_000, 300, 300), LANGUAGES)
    ]
    samples = sample_languages(make_documents(spark, texts, LANGUAGES), passages=20)
    with_duplicates = make_documents(
        spark, texts + texts[2:3] * 50, LANGUAGES + ["fr"] * 50
    )
    assert sample_languages(with_duplicates, passages=20) == samples
    assert len(samples["en"]) <= 20 * (PASSAGE_CHARS + 1)

    unseen = [generate_prose(1, 30, lang).upper() for lang in LANGUAGES]
    unseen += [
        f"{generate_prose(2, 2_000)} {generate_prose(2, 9_000, 'fr')}",
        "12 + 3 = 15 😀",
    ]
    rows = collect_sorted_by_id(
        identify_language(make_documents(spark, unseen), samples)
    )
    assert [row.lang_pred for row in rows] == [*LANGUAGES, "fr", "und"]
    assert all(0 < row.score < 1 for row in rows[:-1])


def test_handles_tied_single_language_and_empty_models(spark):
    models = [{"b": b"same", "a": b"same"}, {"only": b"one"}, {}]
    predictions = [
        identify_language(make_documents(spark, ["some"]), model).first()[-2:]
        for model in models
    ]
    assert predictions == [("a", 0), ("only", 1), ("und", 0)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_edge_case_results(identify_language(docs, sample_languages(docs)))
    non_english = {row.place: row.lang_pred for row in rows if row.lang_pred != "en"}
    assert non_english == {1: "und", 2: "und", 3: "und", 9: "ru", 10: "und"}
    assert all(row.score == 0 for row in rows if row.lang_pred == "und")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, typical, tmp_path
):
    docs = read_table(spark, typical, "documents")
    rows = collect_sorted_by_id(language_predictions(spark, typical))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, collect_sorted_by_id(docs))
        if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(language_predictions(spark, tmp_path)) == rows
