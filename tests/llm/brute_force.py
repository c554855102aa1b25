"""Brute-force reference implementations of the operators in plain Python.

Texts are passed as a list in rank order, and results are returned in the same order.
"""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return _WORD.findall(text or "")


def shingles(tokens, width):
    if len(tokens) < width:
        return {tuple(tokens)} - {()}
    return set(zip(*(tokens[offset:] for offset in range(width))))


def remove_duplicate_units(texts, min_bytes=30):
    """Deduplicate lines and sentences, returning each remaining text and its removed spans."""

    def normalize(start, end):
        return re.sub(r"[^a-z0-9\x80-\U0010ffff]", "", text[start:end].lower()).encode()

    def iter_unit_spans(line):
        yield line.span()
        line_end = line.start() + len(line[0].rstrip("\r\n"))
        delimiters = re.compile(r"[.!?]\s+|。\s*").finditer(
            text, line.start(), line_end
        )
        bounds = sorted(
            {line.start(), *(match.end() for match in delimiters), line_end}
        )
        long_spans = [
            span for span in pairwise(bounds) if len(normalize(*span)) >= min_bytes
        ]
        for (start, end), (next_start, _) in pairwise(
            [*long_spans, (line_end, line_end)]
        ):
            yield from ((start, next_start), (start, end))

    first_seen, results = {}, []
    for index, text in enumerate(texts):
        removed = [(0, 0)]
        for line in re.finditer(r"[^\n]+\n?", text or ""):
            for start, end in iter_unit_spans(line):
                if (
                    key := normalize(start, end)
                    or "".join(words(text[start:end])).encode()
                ):
                    is_duplicate = first_seen.setdefault(key, (index, start)) != (
                        index,
                        start,
                    )
                    if is_duplicate and start >= removed[-1][1]:
                        removed.append((start, end))
        gaps = pairwise([*removed, (None, None)])
        results.append(
            (text and "".join(text[a[1] : b[0]] for a, b in gaps), removed[1:])
        )
    return results


def find_contained_items(texts, items, threshold="0.8", width=5):
    """Return, per text, the containment of each (id, text) item that meets the threshold."""

    def shingle_text(text):
        return shingles(
            re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), width
        )

    item_sets = [
        (item_id, item_set)
        for item_id, text in items
        if (item_set := shingle_text(text))
    ]
    return [
        {
            item_id: len(item_set & doc_set) / len(item_set)
            for item_id, item_set in item_sets
            if not item_set.isdisjoint(doc_set)
            and len(item_set & doc_set) >= Fraction(threshold) * len(item_set)
        }
        for doc_set in map(shingle_text, texts)
    ]


def remove_duplicate_bytes(texts, window):
    """Return each text's remaining bytes and the maximal duplicate spans removed from it."""
    docs = [(text or "").encode() for text in texts]
    doc_ngrams = [
        [doc[pos : pos + window] for pos in range(len(doc) - window + 1)]
        for doc in docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for doc, ngrams in zip(docs, doc_ngrams):
        spans = []
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + window))
        bounds = [0, *(bound for span in spans for bound in span), len(doc)]
        results.append(
            (b"".join(doc[a:b] for a, b in zip(bounds[::2], bounds[1::2])), spans)
        )
    return results


def find_duplicate_passages(texts, width):
    """Return each text's maximal byte spans covered by repeated n-grams of ``width`` words."""
    doc_ngrams = []
    for doc in ((text or "").encode() for text in texts):
        tokens = list(re.finditer(rb"\S+", doc))
        endpoints = zip(tokens, tokens[width - 1 :])
        doc_ngrams.append([(a.start(), doc[a.start() : b.end()]) for a, b in endpoints])
    counts = Counter(ngram for doc in doc_ngrams for _, ngram in doc)
    results = []
    for doc in doc_ngrams:
        spans = []
        for pos, ngram in doc:
            if counts[ngram] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + len(ngram)))
        results.append(spans)
    return results


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def similar_line_numbers(texts, max_edits, min_chars):
    """Return, per text, the indices of lines similar to an earlier one (identical, if short)."""
    seen_long, seen_short, results = set(), set(), []
    for text in texts:
        results.append([])
        for line_number, line in enumerate((text or "").split("\n")):
            if len(line) >= min_chars:
                candidates = (
                    other
                    for other in seen_long
                    if abs(len(other) - len(line)) <= max_edits
                )
                if line in seen_long or any(
                    edit_distance(line, c) <= max_edits for c in candidates
                ):
                    results[-1].append(line_number)
                seen_long.add(line)
            elif words(line):
                if line in seen_short:
                    results[-1].append(line_number)
                seen_short.add(line)
    return results


def jaccard_components(texts, threshold, width):
    """Return each text's shingle count, degree and the lowest index in its connected component."""
    shingle_sets = [
        shingles((text or "").encode().lower().split(), width) for text in texts
    ]
    inverted_index = defaultdict(list)
    for index, doc_set in enumerate(shingle_sets):
        for shingle in doc_set:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    cutoff = Fraction(threshold)
    neighbors = defaultdict(list)
    for (a, b), overlap in overlaps.items():
        if overlap * cutoff.denominator >= cutoff.numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component_ids = {}
    for start in range(len(shingle_sets)):
        queue = [start]
        for index in queue:
            if index not in component_ids:
                component_ids[index] = start
                queue += neighbors[index]
    return [
        (len(doc_set), len(neighbors[index]), component_ids[index])
        for index, doc_set in enumerate(shingle_sets)
    ]


def compute_quality_metrics(text):
    """Return n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pii_spans(text):
    """Return (kind, start, end) for every valid PII match, ordered by start and then kind."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            sum(divmod(d * (1 + pos % 2), 10)) for pos, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def source_targets(sizes, weights, budget_share, max_epochs=2):
    """Allocate the budget across sources by weight, capping each at ``max_epochs`` epochs."""
    targets, budget = {}, budget_share * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [s for s in unallocated if scale * weights[s] > max_epochs * sizes[s]]
        targets |= {
            s: min(scale * weights[s], max_epochs * sizes[s])
            for s in capped or unallocated
        }
    return targets
