"""Small test corpora. All texts are synthetic, including the malformed and toxic ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "  leading,  double and trailing spaces.  ",
    "it's\n\n we'll  go   now\x1c \x85 !",
    "ÀÉÎ straße İstanbul ΟΔΟΣ é ﬁ ▁mark",
    "日本語のテキスト 한국어 문장 हिन्दी पाठ \U0001f600\U0001f9ec",
    "nul\x00byte <|endoftext|> <s> 1,234.50",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "_original",
    "group",
    "key",
    "vector",
    "pool",
    "identity",
    "copy",
    "_salt",
    "first",
    "root",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = ["an", "el", "ir", "on", "ta", "re", "mi", "lo", "su", "ne", "ka", "vi"]
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (doc_id, text, *(metadata or ("en", "web")), len(text or ""))
        for doc_id, text, *metadata in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, an id with two texts, and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, long_text_words), generate_text(2, 80)]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 80)),
        (None, generate_text(4, 80)),
    ]


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
