"""Run each operator on a folder of tables with production settings, one report row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from airtally.llm.decontamination import find_benchmark_items
from airtally.llm.jaccard_join import find_jaccard_groups
from airtally.llm.language_id import identify_language, sample_languages
from airtally.llm.line_dedup import remove_similar_lines
from airtally.llm.mixing import mix_sources, assign_cyclic_weights
from airtally.llm.pii import ENTITY_TYPES, sanitise
from airtally.llm.quality import evaluate_quality
from airtally.llm.substring_dedup import remove_repeated_units
from airtally.llm.suffix_dedup import remove_repeated_spans
from airtally.llm.url_filter import Rule, filter_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and sentences, returning each document's text and removed spans."""
    deduplicated = remove_repeated_units(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        _count("removed").alias("n_removed"),
        "removed_chars",
        "removed",
        "text",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the benchmark items with at least 80% five-word shingle containment."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    matches = find_benchmark_items(docs, items)
    return matches.select("doc_id", "contaminated", "containment", "item_ids")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics after removing every repeated 400-byte substring.

    The last two columns cover repeated passages of over 50 words, whether or not they are removed.
    """
    docs = read_table(spark, folder, "documents")
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        _count("passages").alias("n_passages"),
        passage_bytes.alias("n_passage_bytes"),
    )


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    deduplicated = remove_similar_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _count("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group using a Jaccard threshold of 0.9 on three-word shingles."""
    groups = find_jaccard_groups(
        read_table(spark, folder, "documents"), threshold=0.9, width=3
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and verdict, using the corpus's language profiles."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "reason", "class_distance", "word_distance"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rule in ``URL_RULES`` applies to each page. Unmatched pages are allowed."""
    verdicts = filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, sample_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII counts by kind and all masked spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in ENTITY_TYPES),
        sha2(format_spans(filter_spans(*ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mixed = build_standard_mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1 and 2."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_BUDGET_SHARE
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")
