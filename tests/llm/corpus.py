"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tillhouse.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "12 345, 6.7 !?",
    "It's  two   blanks,\n\n then\ttabs   and   wide ones. ",
    "ÉCOLE école Straße ΟΔΟΣ × ÷, İstanbul é.",
    "日本語の文章です。한국어 🙂🙂 \U0010fffd",
    "<s> </s><unk> <0x41> x<|endoftext|>, y <|endoftext|> ▁▁z",
    "nul\x00inside \x1f \x7f \x85 end",
    "a" * 3000,
    " " * 1500 + "x",
    "ab" * 900 + " " + "=-" * 400,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "number",
    "key",
    "words",
    "spans",
    "first",
    "position",
    "total",
    "content",
    "a.b c",
)


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``num_words`` space-separated random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows(first_id=1000):
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text("long", 30_000)], first_id))
    duplicate_id = first_id + 100
    shared_id = first_id + 101
    rows += [(duplicate_id, random_text("repeated", 40))] * 2 + [
        (shared_id, random_text("one", 40)),
        (shared_id, random_text("other", 40)),
    ]
    return [*rows, (None, random_text("nameless", 40)), (None, None)]


def make_documents(spark, rows, **extra_columns):
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, ``extra_columns`` and ``CONFLICTING_COLUMNS``."""
    df = create_literal_df(
        spark, {"doc_id": "bigint", "text": "string", **extra_columns}, rows
    ).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def count_rows(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))
