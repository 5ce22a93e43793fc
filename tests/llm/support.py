"""Helpers for generating synthetic text and small document DataFrames."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za é ñu".split()

# Synthetic edge cases for tokenization, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  leading and trailing  ",
    "ÀÉÎ İ ß ǅ K stay As They Are",
    "no break em\x1cunit\x85next line",
    "漢字かな交じり文 😀😀 \U0010ffff é",
    "nul\x00inside \x7f � ﻿",
    "a\r\nb\r\n\r\nb\r\n",
    "#*$%&|<> <s> </s> <unk> <0x41>",
    "▁marked ▁▁ a▁b ▁",
    "gap" + " " * 40 + "gap",
    "la " * 40,
    "x" * 3_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate words of two to four random syllables. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents_df(spark, docs: Iterable[tuple], partitions: int = 3) -> DataFrame:
    return create_df(spark, docs, "doc_id long, text string").repartition(partitions)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering the edge-case texts, a very long text, duplicate rows, duplicate IDs and null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 60_000)]
    duplicates = [
        (50, generate_text(1, 70)),
        (50, generate_text(1, 70)),
        (51, generate_text(2, 70)),
        (51, generate_text(3, 70)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_text(1, 70)),
        (None, generate_text(4, 70)),
        (None, None),
        (-7, "one"),
    ]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
