"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ÉCOLE École\u00a0école\u2003x\x1cy\x85z",
    "\n\nline\r\nline\r\n\n",
    "漢字 😀😀 e\u0301 \x00 <|endoftext|> it's 12,345.6  ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text with about one-third stop words and the rest from an open vocabulary."""

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(["the", "of", "and", "to", "a", "in"])
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ne", "su", "ré", "ta", "vo", "ch", "ing"],
                k=rng.randint(2, 5),
            )
        )

    return " ".join(generate_word() for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def get_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{get_sample_dir()}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
