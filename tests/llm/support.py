"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random
import re

from hubward.operators.sizing import local_table
from tests.support import physical_plan

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ka lo mi ru sen tov ad ex ul bri on qua".split()


def generate_prose(seed, n_words, syllables=SYLLABLES, words_per_line=40):
    """Generate sentences of synthetic words. Different seeds share no long passages."""
    rng, parts = random.Random(seed), []
    for index in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        starts_sentence = not parts or parts[-1][-2] == "."
        ends_line = (index + 1) % words_per_line == 0 or index + 1 == n_words
        separator = (
            ".\n" if ends_line else rng.choices([" ", ", ", ". "], [10, 1, 1])[0]
        )
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def edge_case_documents():
    """Return rows covering null IDs, duplicate IDs and rows, and null, blank, unusual or long text."""
    return [
        (1, generate_prose(1, 80)),
        (1, generate_prose(1, 80)),
        (1, generate_prose(2, 60)),
        (None, generate_prose(3, 70)),
        (None, generate_prose(3, 70)),
        (None, None),
        (-5, generate_prose(3, 70)),
        (2, None),
        (3, ""),
        (4, " \t\n\r\x0b\x0c "),
        (5, "word"),
        (6, "Two  WORDS\n"),
        (7, "ÉCOLE İstanbul straße 漢字 🙂 x y\x1fz \x00 á it's <|endoftext|> 12³"),
        (8, "#*$ %&| <> 123 456"),
        (9, "same line\nsame line\n\n\nsame line \nsame line\r\nsame line"),
        (10, "a" * 3000),
        (11, "la " * 2000),
        (2**62, generate_prose(4, 60_000)),
    ]


def documents(spark, rows, partitions=3, schema=DOCUMENT_SCHEMA):
    return local_table(spark, rows, schema).repartition(partitions)


def documents_from_texts(spark, texts, partitions=3):
    return documents(spark, list(enumerate(texts)), partitions)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output and internal columns."""
    internal_names = "key row id count word block shard size position start part serial draw a.b".split()
    extra_names = dict.fromkeys(
        name for name in [*names, *internal_names] if name not in df.columns
    )
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in extra_names))


def collect_column_by_id(df, column):
    return dict(df.select("doc_id", column).collect())


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))
