"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the previous stage's full output and is materialized before the next one starts, so
losing an executor never recomputes an earlier stage. Stages preserve their input columns, whatever
their names, and return empty output for empty input. Null ids, languages and sources are allowed.
Ties between duplicate documents or lines are broken by smallest id, nulls last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, size, when

from airtally.llm.corpus import Corpus
from airtally.llm.decontamination import find_benchmark_items
from airtally.llm.jaccard_join import remove_near_duplicates
from airtally.llm.line_dedup import remove_similar_lines
from airtally.llm.quality import evaluate_quality
from airtally.llm.queries import read_table, build_standard_mix
from airtally.llm.staging import staged


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    corpus = Corpus.of(docs, text="text", lang="lang")
    return corpus.result(evaluate_quality(corpus.rows).filter("kept"), {})


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, updating ``n_chars`` on change.

    Short lines are removed only as exact duplicates. A document is dropped if all its non-blank
    lines are removed, as with the second of two duplicate rows. Null and empty texts are kept.
    """
    corpus = Corpus.of(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    n_removed = size("removed_lines")
    deduped = remove_similar_lines(corpus.rows).filter(
        (n_removed == 0) | (n_removed < col("n_lines"))
    )
    n_chars = when(n_removed > 0, length("text")).otherwise(col("n_chars"))
    return corpus.result(deduped, {"text": col("text"), "n_chars": n_chars})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster (5-word shingle Jaccard >= 0.8) and all texts with no words."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Texts with no words are kept."""
    corpus = Corpus.of(docs, doc_id="doc_id", text="text")
    annotated = find_benchmark_items(
        corpus.rows, read_table(spark, sf_dir, "benchmark")
    )
    return corpus.result(annotated.filter(~col("contaminated")), {})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled by the standard mix, numbered from 1 in ``epoch``.

    Texts with no words are never sampled, and an existing ``epoch`` column is replaced.
    """
    corpus = Corpus.of(docs, doc_id="doc_id", text="text", source="source")
    sampled = build_standard_mix(corpus.rows).filter(col("copies") > 0)
    return corpus.result(sampled, {"epoch": explode(sequence(lit(1), "copies"))})


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_similar_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    return _run_stages(read_table(spark, sf_dir, "documents"), len(STAGES), sf_dir)


@staged
def _run_stages(docs: DataFrame, stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``stages`` stages, deleting each intermediate once the next is materialized."""
    _, stage_fn = STAGES[stages - 1]
    stage_input = _run_stages(docs, stages - 1, sf_dir) if stages > 1 else docs
    return stage_fn(docs.sparkSession, stage_input, sf_dir)
