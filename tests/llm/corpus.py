"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

SYLLABLES = ["ba", "ne", "ri", "to", "lu", "mé", "sa", "kö"]
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    " leading and  double spaces ",
    "tabs\tand\r\nbreaks\n\n\nbetween",
    "ÀB àb no\xa0break thin\u2009space \x1cseparator \x85 \u3000 wide",
    "日本語のテキスト 🙂🙂 emoji",
    "nul\x00byte and back\\slash, it's 42!",
]


def make_random_text(rng: random.Random, n_words: int, vocabulary=WORDS) -> str:
    """Return a text of `n_words` words sampled from `vocabulary`."""
    return " ".join(rng.choices(vocabulary, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
    return " ".join(words)


def make_documents(spark, texts, **extra_columns):
    """Create a DataFrame with a zero-based `doc_id`, `text` and constant `extra_columns`."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    rows = [
        (doc_id, text, *extra_columns.values()) for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_by_doc_id(df, *columns):
    """Collect `columns` in `doc_id` order, as tuples or as plain values for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def split_ascii_words(text):
    """Lowercase A-Z and split on ASCII whitespace, returning the words as bytes."""
    return (text or "").encode().lower().split()
