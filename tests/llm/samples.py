"""Synthetic texts and DataFrames for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "input_0",
    "input_1",
    "digest",
    "key",
    "found",
    "lines",
    "part",
    "a.b c",
)

_SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "ou", "st", "ly", "ea", "nd", "on"),
    "de": ("sch", "ung", "ei", "ü", "keit", "ge", "pf", "ß", "ver", "ach"),
    "fr": ("eau", "é", "oi", "que", "ment", "aux", "ç", "elle", "ai", "è"),
    "ru": ("ов", "ско", "ни", "ть", "ра", "же", "пр", "ый", "да", "ле"),
}
_COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "is"),
    "de": ("der", "die", "und", "mit", "ist"),
    "fr": ("le", "de", "la", "et", "les"),
    "ru": ("и", "в", "не", "на", "что"),
}


def generate_prose(seed, n_words, lang="en"):
    """Generate ``n_words`` words of synthetic text, about a third of them stop words."""
    rng = random.Random(f"{lang} {seed}")

    def generate_word():
        if rng.random() < 0.33:
            return rng.choice(_COMMON_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng, items, n_edits, alphabet):
    """Apply ``n_edits`` random insertions, deletions and substitutions to a copy of ``items``."""
    items = list(items)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items


def make_documents(spark, texts, langs=None, sources=None):
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    langs = langs or ["en"] * len(texts)
    sources = sources or ["web"] * len(texts)
    rows = zip(
        range(len(texts)), texts, langs, sources, (len(text or "") for text in texts)
    )
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)


# In rank order: by id with nulls last, and then by text.
EDGE_CASE_ROWS = [
    (-5, generate_prose("first", 90), "en", "web", 1),
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n\r\n", "en", None, 5),
    (4, generate_prose("twice", 90), "en", "books", 1),
    (4, generate_prose("twice", 90), "en", "books", 1),
    (5, "a " + generate_prose("one id", 90), "en", "web", 1),
    (5, "b " + generate_prose("two texts", 90), None, "web", 1),
    (
        6,
        generate_prose("long", 60_000) + "\n" + generate_prose("first", 90),
        "en",
        "books",
        1,
    ),
    (7, "\ufeff😀 \0 " + generate_prose("marks", 90, "ru"), "ru", "", 1),
    (None, None, "en", "web", None),
    (None, generate_prose("first", 90), "en", None, 1),
]
EDGE_CASE_TEXTS = [row[1] for row in EDGE_CASE_ROWS]


def make_edge_case_documents(spark):
    """Return ``EDGE_CASE_ROWS`` reversed, with a ``place`` index and the conflicting columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [
        (*row, index, *CONFLICTING_COLUMNS) for index, row in enumerate(EDGE_CASE_ROWS)
    ]
    return spark.createDataFrame(
        rows[::-1], f"{DOCUMENTS_SCHEMA}, place long, {extra_schema}"
    )


def collect_edge_case_results(result):
    """Collect edge case results in order, asserting that input rows and columns are preserved."""
    rows = sorted(result.collect(), key=lambda row: row.place)
    assert [(r.doc_id, r.lang, r.source) for r in rows] == [
        (r[0], r[2], r[3]) for r in EDGE_CASE_ROWS
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def collect_sorted_by_id(result):
    return sorted(result.collect(), key=lambda row: row.doc_id)
