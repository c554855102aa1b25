"""Quality filters based on length, repetition and distance from a language profile.

Prose in a given language has a stable distribution of character classes and common words. Menus,
all-caps text, keyword lists and symbol noise deviate from it, which produces a large
Jensen-Shannon distance between the document's histograms and the language's.
"""

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    from_json,
    greatest,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airtally.llm.corpus import Corpus
from airtally.llm.expressions import let, with_columns_no_inline, words
from airtally.llm.staging import stage
from airtally.operators.groups import top_n_per_group
from airtally.sources.scratch import scratch_scope

# Uppercase letters, sentence punctuation, digits, and other non-letters. Whitespace and the
# remaining letters form two additional classes.
CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"[.,;:'\"()\-\p{Pi}\p{Pf}]",
    r"\p{N}",
    r"[^.,;:'\"()\-\p{Pi}\p{Pf}\p{L}\p{M}\p{N}\p{Z}]",
)

# Java matches an enumerated character class with one table lookup, but checks ranges sequentially.
_PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase}{string.whitespace}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Each distance (0 to 1) only applies to texts of its minimum length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.19
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.27
    min_words_for_common_words: int = 150


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over common words plus "other"."""

    language: str
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


def build_language_profiles(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 1_000,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageProfile]:
    """Build a profile for each language with at least ``min_words`` words across its documents.

    Each class in ``CHAR_CLASS_PATTERNS`` uses its median share across documents, which is robust
    to low-quality outliers. Rows without a language or text are ignored. Raises ``ValueError`` if
    more than ``max_languages`` qualify, as the column is then unlikely to contain language labels.
    """
    labelled_docs = (
        Corpus.of(docs, text=text_col, lang=lang_col)
        .rows.select("lang", "text")
        .dropna()
    )
    text = col("text")
    char_features = with_columns_no_inline(
        labelled_docs.filter(text != ""),
        marks=_extract_special_chars(text),
        chars=length(text),
    )
    # Round so the median only has to buffer about a thousand distinct values at most.
    shares = (
        F.round(count / col("chars"), 3) for count in _char_class_counts(col("marks"))
    )
    char_stats = char_features.groupBy("lang").agg(
        array(*map(median, shares)).alias("marked"), F.sum("chars").alias("chars")
    )
    with scratch_scope():
        occurrences = labelled_docs.select("lang", explode(words(text)).alias("word"))
        vocabulary = stage(occurrences.groupBy("lang", "word").count())
        totals = vocabulary.groupBy("lang").agg(
            F.sum("count").alias("words"),
            F.sum(col("count") * length("word")).alias("word_chars"),
        )
        words_with_letters = vocabulary.filter(col("word").rlike(r"\p{L}"))
        top_words = (
            top_n_per_group(
                words_with_letters, ["lang"], [desc("count"), "word"], common_words
            )
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("word", "count"))).alias("common"))
        )
        language_stats = (
            totals.filter(col("words") >= min_words)
            .join(top_words, "lang")
            .join(char_stats, "lang")
            .orderBy("lang")
            .take(max_languages + 1)
        )
    if len(language_stats) > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")
    return [_build_profile(row) for row in language_stats]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Sequence[LanguageProfile] | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute document-level quality metrics and flag which documents to keep.

    A text is kept if it passes the base rules and is close enough to any profile, so a wrong or
    null language label is not penalised. Profiles are built from the corpus unless provided, in
    which case there is no shuffle. If a text's language has no profile, only the base rules apply.

    Returns every row, including duplicates, with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in
    repeated trigrams), ``base_failed``, the nearest ``profile`` (ties broken by name) with its
    ``class_distance`` and ``word_distance`` (null if the text is too short), the rejection
    ``reason``, and ``kept``. Null and empty texts have no words and fail. Other columns are
    preserved unless they collide with an output column. Empty input produces empty output.
    """
    if profiles is None:
        profiles = build_language_profiles(docs, text_col=text_col, lang_col=lang_col)
    corpus = Corpus.of(docs, text=text_col, lang=lang_col)
    text = coalesce("text", lit(""))
    rows = with_columns_no_inline(
        corpus.rows, words=words(text), marks=_extract_special_chars(text)
    )
    rows = with_columns_no_inline(rows, windows=_sorted_ngram_hashes(col("words")))
    rows = with_columns_no_inline(
        rows,
        base=_base_metrics(text, col("words"), col("marks"), col("windows")),
        marked=array(*_char_class_counts(col("marks"))),
        by_word=_common_word_counts(col("words"), profiles),
    )
    n_chars = length(text)
    word_chars = col("base.word_chars")
    special_counts = col("marked")
    class_counts = concat(
        array(n_chars - word_chars, word_chars - _array_sum(special_counts)),
        special_counts,
    )
    histograms = struct(
        n_chars.alias("chars"),
        class_counts.alias("by_class"),
        col("base.n_words").alias("words"),
        "by_word",
    )
    rows = with_columns_no_inline(
        rows, nearest=_nearest_profile(histograms, profiles, rules)
    )

    metrics, nearest = col("base"), col("nearest")
    is_too_short = metrics["n_words"] < rules.min_words
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    is_comparable = col("lang").isNull() | col("lang").isin(
        [p.language for p in profiles]
    )
    reason = (
        when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(is_comparable, nearest["fault"])
    )
    return corpus.result(
        rows,
        {
            **{name: metrics[name] for name in rows.schema["base"].dataType.names},
            "base_failed": is_too_short | is_repetitive,
            **{
                name: nearest[name]
                for name in ("profile", "class_distance", "word_distance")
            },
            "reason": reason,
            "kept": reason.isNull(),
        },
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(first, second, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _build_profile(stats: Row) -> LanguageProfile:
    common_counts = dict(stats.common)
    word_char_share = stats.word_chars / stats.chars
    raw_shares = (
        1 - word_char_share,
        max(word_char_share - sum(stats.marked), 0),
        *stats.marked,
    )
    word_counts = (*common_counts.values(), stats.words - sum(common_counts.values()))
    return LanguageProfile(
        stats.lang,
        class_shares=tuple(share / sum(raw_shares) for share in raw_shares),
        common_words=tuple(common_counts),
        word_shares=tuple(count / stats.words for count in word_counts),
    )


def _extract_special_chars(text: Column) -> Column:
    """Strip a-z and whitespace so the patterns for rarer character classes scan less text."""
    return regexp_replace(text, _PLAIN_TEXT_PATTERN, "")


def _char_class_counts(special_chars: Column) -> list[Column]:
    return [
        regexp_count(special_chars, lit(pattern)) for pattern in CHAR_CLASS_PATTERNS
    ]


def _base_metrics(
    text: Column, tokens: Column, special_chars: Column, ngram_hashes: Column
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(special_chars, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda values: size(values) - size(array_distinct(values))
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(tokens, ngram_hashes),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _sorted_ngram_hashes(tokens: Column) -> Column:
    """Pack each n-gram's hash (high 32 bits) and start into a long, sorted to group duplicates."""
    count = greatest(size(tokens) - _NGRAM_SIZE + 1, lit(0))
    ngrams = arrays_zip(
        *(F.slice(tokens, offset + 1, count) for offset in range(_NGRAM_SIZE))
    )
    return sort_array(
        transform(
            ngrams, lambda ngram, start: shiftleft(xxhash64(ngram), 32).bitwiseOR(start)
        )
    )


def _count_words_in_repeated_ngrams(tokens: Column, ngram_hashes: Column) -> Column:
    """Count words in repeated n-grams, re-sorting hash matches by text to rule out collisions."""

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(0xFFFFFFFF).cast("int")

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return struct(phrase.alias("phrase"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        positions = starts
        for _ in range(_NGRAM_SIZE - 1):
            positions = array_union(starts, transform(positions, lambda pos: pos + 1))
        return size(positions)

    hash_matches = _adjacent_duplicates(
        ngram_hashes, lambda packed: shiftright(packed, 32)
    )
    candidates = let(
        hash_matches, lambda pairs: array_union(pairs["own"], pairs["next"])
    )
    sorted_ngrams = sort_array(
        transform(transform(candidates, unpack_start), build_ngram)
    )
    exact_matches = let(
        sorted_ngrams,
        lambda ngrams: _adjacent_duplicates(ngrams, lambda ngram: ngram["phrase"]),
    )
    repeated_starts = let(
        exact_matches,
        lambda pairs: array_union(pairs["own"]["at"], pairs["next"]["at"]),
    )
    return let(repeated_starts, count_covered_words)


def _adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    next_values = F.slice(sorted_values, 2, size(sorted_values))
    pairs = arrays_zip(sorted_values.alias("own"), next_values.alias("next"))
    return F.filter(pairs, lambda pair: key(pair["own"]) == key(pair["next"]))


def _common_word_counts(tokens: Column, profiles: Sequence[LanguageProfile]) -> Column:
    def count_by_word(common_tokens: Column) -> Column:
        return map_from_entries(
            transform(
                array_distinct(common_tokens),
                lambda word: struct(
                    word, size(common_tokens) - size(array_remove(common_tokens, word))
                ),
            )
        )

    vocabulary = sorted({word for profile in profiles for word in profile.common_words})
    return let(F.filter(tokens, lambda word: word.isin(vocabulary)), count_by_word)


def _nearest_profile(
    histograms: Column, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    return let(
        histograms,
        lambda observed: array_min(
            transform(
                _profile_literals(profiles),
                lambda profile: _compare_to_profile(observed, profile, rules),
            )
        ),
    )


def _profile_literals(profiles: Sequence[LanguageProfile]) -> Column:
    return from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])),
        "array<struct<language: string, class_shares: array<double>,"
        " common_words: array<string>, word_shares: array<double>>>",
    )


def _compare_to_profile(
    histograms: Column, profile: Column, rules: QualityRules
) -> Column:
    """Compare a document to one profile. Results sort with passing ones first, then by distance."""

    def compute_distance(
        counts: Column, total: Column, min_total: int, expected: Column
    ) -> Column:
        shares = transform(counts, lambda count: count / total)
        return when(
            total >= max(min_total, 1), jensen_shannon_distance(shares, expected)
        )

    def build_result(distances: Column) -> Column:
        reason = when(distances[0] > rules.max_class_distance, "odd_characters").when(
            distances[1] > rules.max_word_distance, "odd_words"
        )
        non_null_distances = array_compact(distances)
        return struct(
            reason.alias("fault"),
            _array_sum(non_null_distances).alias("distance"),
            when(size(non_null_distances) > 0, profile["language"]).alias("profile"),
            distances[0].alias("class_distance"),
            distances[1].alias("word_distance"),
        )

    common_counts = transform(
        profile["common_words"],
        lambda word: coalesce(histograms["by_word"][word], lit(0)),
    )
    word_counts = let(
        common_counts,
        lambda counts: concat(counts, array(histograms["words"] - _array_sum(counts))),
    )
    class_counts = histograms["by_class"]
    distances = array(
        compute_distance(
            class_counts,
            histograms["chars"],
            rules.min_chars_for_classes,
            profile["class_shares"],
        ),
        compute_distance(
            word_counts,
            histograms["words"],
            rules.min_words_for_common_words,
            profile["word_shares"],
        ),
    )
    return let(distances, build_result)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
