"""Mask PII and the terms that could be used to infer it.

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers.
Masking them is not enough if the same entity co-occurs with the same rare terms in other documents.
Following Sánchez and Batet (2016), a term's disclosure risk is its pointwise mutual information
(PMI) with the entity divided by the entity's information content. It is 1 if the term only ever
occurs with the entity.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airtally.llm.corpus import Corpus
from airtally.llm.expressions import (
    max_preceding_ends,
    digest,
    let,
    match_spans,
    text_between,
    with_columns_no_inline,
)
from airtally.llm.staging import stage, staged

_TERM_PATTERN = r"[\p{L}\p{M}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class _EntityType(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_TYPES = {
    "email": _EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _EntityType(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, lower
    ),
    "card": _EntityType(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": _EntityType(
        r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}


def first_letters(term: Column) -> Column:
    """Generalise a term to its first three letters plus a wildcard (the default strategy)."""
    return concat(substring(term, 1, 3), lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 2,
    generalise: Callable[[Column], Column] = first_letters,
    text_col: str = "text",
) -> DataFrame:
    """Mask each text's PII entities and any terms whose disclosure risk exceeds ``max_disclosure``.

    Terms are lowercased runs of letters, and probabilities are fractions of all documents. A term
    is only considered if it co-occurs with the entity in at least ``min_texts`` distinct texts. It
    is replaced by ``generalise(term)`` if that passes the same check, and fully redacted otherwise.

    Returns every row with its text masked and a ``spans`` array, sorted by ``start`` and then the
    ``rank`` of the ``kind``: ``email``, ``ip``, ``card``, ``phone`` or ``term``. Each span also has
    an ``end`` (exclusive, in code points of the original text) and a ``mask``. Spans of different
    kinds may overlap. Texts without entities, including null and empty ones, are unchanged, and
    duplicate rows get the same result. Other columns are preserved unless named ``spans``. Empty
    input produces empty output.
    """
    corpus = Corpus.of(docs, text=text_col)
    rows = with_columns_no_inline(corpus.rows, entities=_find_entity_spans(col("text")))
    pii_docs = stage(
        rows.filter(size("entities") > 0).withColumn("digest", digest(col("text")))
    )
    disclosing_terms = _find_disclosing_terms(
        pii_docs, corpus.rows, max_disclosure, min_texts, generalise
    )

    masked_docs = with_columns_no_inline(
        pii_docs.join(disclosing_terms, "digest", "left"),
        spans=_merge_spans(col("entities"), coalesce("terms", array())),
    )
    masked_docs = masked_docs.withColumn("text", _mask_spans(col("text"), col("spans")))
    # Most texts contain no PII, so they bypass the join and masking.
    clean_docs = rows.filter(size("entities") == 0).withColumn("spans", array())
    return corpus.result(
        masked_docs.select(*clean_docs.columns).union(clean_docs),
        {text_col: col("text"), "spans": col("spans")},
    )


def _build_span(match: Column, kind: str, mask: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit([*ENTITY_TYPES, "term"].index(kind)).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        mask.alias("mask"),
    )


def _find_entity_spans(text: Column) -> Column:
    def find_by_type(name: str, entity_type: _EntityType) -> Column:
        valid_matches = F.filter(
            match_spans(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        return transform(
            valid_matches,
            lambda match: struct(
                _build_span(match, name, lit(f"[{name.upper()}]")).alias("span"),
                concat_ws(":", lit(name), entity_type.identity(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    entities = concat(
        *(find_by_type(name, entity_type) for name, entity_type in ENTITY_TYPES.items())
    )
    return when(text.rlike("[0-9@]"), entities).otherwise(array())


@staged
def _find_disclosing_terms(
    holders: DataFrame,
    docs: DataFrame,
    max_disclosure: float,
    min_texts: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return, per text digest, the spans of the ``terms`` that disclose one of its entities.

    ``holders`` is the subset of ``docs`` that contains at least one PII entity.
    """
    texts = stage(
        holders.groupBy("digest").agg(
            count("*").alias("copies"),
            first("text").alias("text"),
            first(array_distinct("entities.entity")).alias("entities"),
        )
    )
    term = explode(_extract_terms(col("text"), generalise)).alias("clue")
    cooccurrences = stage(
        texts.join(_find_frequent_entities(texts, min_texts), "digest").select(
            "digest", "copies", "entity", "entity_docs", term
        )
    )
    pair_counts = (
        cooccurrences.groupBy("entity", "entity_docs", "clue")
        .agg(F.sum("copies").alias("joint_docs"), count("*").alias("texts"))
        .filter(col("texts") >= min_texts)
    )
    doc_frequencies = (
        docs.select(term).groupBy("clue").agg(count("*").alias("clue_docs"))
    )
    information_content = log(docs.count() / col("entity_docs"))
    pmi = information_content + log(col("joint_docs") / col("clue_docs"))
    risky_pairs = (
        stage(pair_counts)
        .join(stage(doc_frequencies), "clue")
        .filter(pmi > max_disclosure * information_content)
    )
    disclosing_terms = cooccurrences.join(
        stage(risky_pairs.select("entity", "clue")), ["entity", "clue"], "semi"
    )
    return _find_term_spans(
        texts, stage(disclosing_terms.select("digest", "clue").distinct()), generalise
    )


def _extract_terms(text: Column, generalise: Callable[[Column], Column]) -> Column:
    """Return a text's distinct terms and their generalisations."""
    terms = transform(
        array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0)), lower
    )
    return let(terms, lambda values: array_union(values, transform(values, generalise)))


def _find_frequent_entities(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return each text's entities that occur in at least ``min_texts`` texts, with document counts.

    Entities that occur in exactly the same texts have identical statistics and share one key, so
    a long list of addresses is paired with its terms only once.
    """
    mentions = texts.select("digest", "copies", explode("entities").alias("value"))
    frequent_entities = (
        mentions.groupBy("value")
        .agg(
            bit_xor(xxhash64("digest")).alias("entity"),
            F.sum("copies").alias("entity_docs"),
            count("*").alias("texts"),
        )
        .filter(col("texts") >= min_texts)
    )
    frequent_mentions = mentions.join(stage(frequent_entities), "value")
    return frequent_mentions.select("digest", "entity", "entity_docs").distinct()


def _find_term_spans(
    texts: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    occurrences = (
        texts.join(disclosing_terms.select("digest").distinct(), "digest")
        .select(
            "digest", explode(match_spans(col("text"), _TERM_PATTERN)).alias("found")
        )
        .withColumn("clue", lower("found.value"))
        .join(disclosing_terms, ["digest", "clue"], "semi")
        .withColumn("clue", generalise(col("clue")))
        .join(
            disclosing_terms.withColumn("unsafe", lit(True)), ["digest", "clue"], "left"
        )
    )
    mask = coalesce(when(col("unsafe").isNull(), col("clue")), lit("[TERM]"))
    spans = collect_list(_build_span(col("found"), "term", mask))
    return occurrences.groupBy("digest").agg(spans.alias("terms"))


def _merge_spans(entities: Column, terms: Column) -> Column:
    """Combine and sort entity and term spans, dropping terms nested inside an entity."""

    def drop_nested_terms(spans: Column) -> Column:
        nullable_spans = zip_with(
            spans,
            max_preceding_ends(spans),
            lambda span, max_prev_end: when(
                (span["kind"] != "term") | (span["end"] > max_prev_end), span
            ),
        )
        return array_compact(nullable_spans)

    return let(sort_array(concat(entities["span"], terms)), drop_nested_terms)


def _mask_spans(text: Column, spans: Column) -> Column:
    def trim_overlap(span: Column, max_prev_end: Column) -> Column:
        trimmed = span.withField("start", greatest(span["start"], max_prev_end))
        return when(span["end"] > max_prev_end, trimmed)

    def interleave_masks(mask_spans: Column) -> Column:
        return zip_with(
            text_between(text, mask_spans),
            mask_spans["mask"],
            lambda segment, mask: concat_ws("", segment, mask),
        )

    disjoint_spans = array_compact(
        zip_with(spans, max_preceding_ends(spans), trim_overlap)
    )
    return array_join(let(disjoint_spans, interleave_masks), "")
