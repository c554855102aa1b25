"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that also occur in a language sample. The better
the sample predicts the text, the fewer phrases are needed. A suffix automaton of the sample finds
those phrases with one table lookup per byte, vectorized across thousands of text chunks.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtally.llm.corpus import Corpus
from airtally.llm.staging import stage
from airtally.llm.tasks import build_translation_table
from airtally.operators.groups import top_n_per_group
from airtally.sources.scratch import scratch_scope

UNDETERMINED = "und"
PASSAGE_CHARS = 256

# Texts are parsed in chunks of this many bytes. Each split adds at most one phrase per language.
CHUNK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_ALPHABETIC_TABLE = build_translation_table(bytes.isalpha)
_CHUNK_BATCH_SIZE = 8_192
_AUTOMATON_CACHE_SIZE = 8
_PADDING, _UNKNOWN = 0, 1


def sample_languages(
    labelled: DataFrame,
    passages: int = 256,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build the model by sampling up to ``passages`` distinct passages per language.

    Passages have at most ``PASSAGE_CHARS`` characters and are sampled by hash from the full text
    of all labelled rows, so row order and duplicates do not affect the result. Rows with a null
    language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, which limits the model to tens of megabytes.
    """
    df = Corpus.of(labelled, text=text_col, lang=lang_col).rows.where(
        "lang IS NOT NULL"
    )
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}+"), 0)
    hashed_passages = (
        df.select("lang", explode(passage_array).alias("passage"))
        .where(col("passage").rlike(_LETTER_PATTERN))
        .withColumn("draw", xxhash64("passage"))
    )
    with scratch_scope():
        distinct_hashes = hashed_passages.select("lang", "draw").distinct()
        sampled_hashes = stage(
            top_n_per_group(distinct_hashes, ["lang"], ["draw"], passages)
        )
        if sampled_hashes.where(col("place") == 1).count() > max_languages:
            raise ValueError(f"{lang_col} holds more than {max_languages} languages")
        ranked_passages = collect_set(
            struct("place", lower("passage").alias("passage"))
        )
        samples = (
            hashed_passages.join(broadcast(sampled_hashes), ["lang", "draw"])
            .groupBy("lang")
            .agg(array_join(sort_array(ranked_passages)["passage"], " ").cast("binary"))
            .collect()
        )
    return {
        language: _strip_non_letters(sample) for language, sample in sorted(samples)
    }


def identify_language(
    docs: DataFrame, samples: Mapping[str, bytes], text_col: str = "text"
) -> DataFrame:
    """Label each document with the language whose sample encodes its full text in the fewest bits.

    Each phrase costs the bits of a pointer into the sample, so longer samples have no inherent
    advantage. Case, digits and ASCII punctuation are ignored. No shuffle is required.

    Returns every row, including duplicates, with ``lang_pred`` and ``score``: the fraction of bits
    saved relative to the second-best language, or 1 if there is only one language. Ties go to the
    first language by name. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if ``samples`` is empty. Other columns pass through unless they share a name with an
    output column.
    """
    corpus = Corpus.of(docs, text=text_col)
    if not samples:
        return corpus.result(
            corpus.rows, {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    languages = sorted(samples)
    model = docs.sparkSession.sparkContext.broadcast(
        [samples[name] for name in languages]
    )

    @pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        get_automaton = lru_cache(_AUTOMATON_CACHE_SIZE)(parsing_automaton)
        for texts in batches:
            chunks, text_indexes = split_into_chunks(
                [_strip_non_letters(text or b"") for text in texts]
            )
            bit_costs = np.full((len(languages) + 1, len(texts)), np.inf)
            for index, sample in enumerate(model.value):
                phrases_per_chunk = count_phrases(chunks, *get_automaton(sample))
                phrases_per_text = np.bincount(
                    text_indexes, phrases_per_chunk, len(texts)
                )
                bit_costs[index] = np.maximum(phrases_per_text, 1) * math.log2(
                    len(sample) + 256
                )
            best, second_best = np.sort(bit_costs, axis=0)[:2]
            predictions = [languages[index] for index in bit_costs.argmin(axis=0)]
            yield pd.DataFrame(
                {"language": predictions, "score": 1 - best / second_best}
            )

    scored_docs = corpus.rows.withColumn("found", predict(lower("text").cast("binary")))
    has_letters = col("text").rlike(_LETTER_PATTERN)
    return corpus.result(
        scored_docs,
        {
            "lang_pred": when(has_letters, col("found.language")).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letters, col("found.score")).otherwise(0.0),
        },
    )


def parsing_automaton(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Compile the sample's suffix automaton into a byte-to-symbol map and a flat transition table.

    The table is indexed by state and symbol. Each entry is twice the offset of the next state's
    row, plus one if the byte starts a new phrase. Row 0 is the state between phrases; a byte that
    does not occur in the sample resets to it.
    """
    alphabet = sorted(set(sample))
    num_symbols = len(alphabet) + 2
    symbols = np.full(256, _UNKNOWN, np.int32)
    symbols[alphabet] = range(2, num_symbols)
    symbols[0] = _PADDING

    transitions = _build_suffix_automaton(sample)
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    sources, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
    table = np.zeros((len(transitions) + 1, num_symbols), np.int32)
    table[sources + 1, symbols[labels]] = 2 * num_symbols * (targets + 1)
    np.copyto(table, table[1] + 1, where=table == 0)
    table[:, _PADDING] = 0
    return symbols, table.ravel()


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded rows of ``CHUNK_BYTES``, and each row's source text index."""
    chunk_counts = [math.ceil(len(text) / CHUNK_BYTES) for text in texts]
    padded = bytearray()
    for text, count in zip(texts, chunk_counts):
        padded += text.ljust(count * CHUNK_BYTES, b"\0")
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)
    return chunks, np.repeat(np.arange(len(texts)), chunk_counts)


def count_phrases(
    chunks: np.ndarray, symbols: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each chunk."""
    phrase_counts = np.zeros(len(chunks), np.int32)
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        batch = slice(start, start + _CHUNK_BATCH_SIZE)
        batch_counts = phrase_counts[batch]
        entries = np.zeros_like(batch_counts)
        for column in np.ascontiguousarray(chunks[batch].T):
            entries = table.take((entries >> 1) + symbols.take(column))
            batch_counts += entries & 1
    return phrase_counts


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's byte transitions (Blumer et al., 1985). State 0 is the empty string."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def _strip_non_letters(text: bytes) -> bytes:
    return b" ".join(text.translate(_ALPHABETIC_TABLE).split())
