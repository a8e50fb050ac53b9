"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from pitscore.runtime import create_small_df

FUNCTION_WORDS = "the of and to in a is that it for".split()
SYLLABLES = "ba ke li mo nu ra se ti vo zu ché ñor".split()


def make_df(spark, rows, ddl):
    column_names = [field.split()[0] for field in ddl.split(", ")]
    return create_small_df(spark, [dict(zip(column_names, row)) for row in rows], ddl)


def make_documents_df(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` pairs or plain texts, whose index becomes the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id long, text string")


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else rare_word

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate ``word_count`` random words, grouped into ten-word sentences."""
    tokens = words(rng, word_count)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    )


def generate_corrupted_text(rng: random.Random, kind: int) -> str:
    """Generate synthetic text with one of four kinds of corruption."""
    tokens = words(rng, 120)
    return [
        " ".join(word + rng.choice(["@@", "{}", "##"]) for word in tokens),
        " ".join(f"{word.upper()}!" for word in tokens[:20] * 6),
        " | ".join(word for word in tokens if len(word) > 4),
        " ".join(word for word in tokens[:6] for _ in range(20)),
    ][kind % 4]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with ``num_edits`` random substitutions, insertions or deletions."""
    result = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(result) or 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        result[position : position + num_removed] = words(rng, num_added)
    return result


def shingles(text: str | None, width: int) -> list[tuple]:
    """Return ASCII-lowercased word n-grams in order; a non-empty text under ``width`` words yields one."""
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
