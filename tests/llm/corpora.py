"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row spans start end kept ids host failed measures findings first token count bytes "
    "n_words score guess _word _bits"
).split()

_SYLLABLES = "ka to mi re su na lo pe é ñu 語 da".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Generate (id, text) rows with nulls, blanks, duplicate ids and rows, and a very long text."""
    duplicate_text = generate_text(rng, 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t "),
        (-4, "\0\N{GRINNING FACE}\N{NO-BREAK SPACE}É"),
        (None, None),
        (None, generate_text(rng, 70)),
        (None, generate_text(rng, 70)),
        (-5, generate_text(rng, 70)),
        (-5, generate_text(rng, 70)),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (2**63 - 1, generate_text(rng, 90_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return create_df(spark, schema, rows).withColumns(extra_columns)


def find_true_spans(flags: Sequence[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open (start, end) span of each maximal run of true flags."""
    edges = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return tuple(zip(edges[::2], edges[1::2]))
