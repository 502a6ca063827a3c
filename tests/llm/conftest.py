from __future__ import annotations

import random
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_sample_rows


@dataclass
class Corpus:
    folder: str
    rows: list[tuple[int | None, str | None]]


def _write_corpus(data_dir, rows) -> Corpus:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    # Extra columns whose names collide with those the operators use.
    colliding_columns = [
        "ids",
        "n_tokens",
        "kept",
        "fingerprint",
        "secrets",
        "position",
        "row",
        "runs",
        "training",
        "a.b",
    ]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        | {name: pa.array(["x"] * len(rows), pa.string()) for name in colliding_columns}
    )
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(random.Random(9), 30)]}),
        data_dir / "benchmark.parquet",
    )
    return Corpus(str(data_dir), rows)


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    """Sample documents plus edge-case texts, very long texts, a duplicate row and a row with a null ID."""
    rng = random.Random(1)
    extra_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 180_000),
        "x" * 20_000,
        "again " * 3000,
    ]
    duplicate_row = (-5, generate_text(rng, 40))
    rows = [
        *read_sample_rows("documents", "doc_id", "text"),
        *enumerate(extra_texts, 10**12),
        duplicate_row,
        duplicate_row,
    ]
    return _write_corpus(
        tmp_path_factory.mktemp("mixed"), [*rows, (None, generate_text(rng, 30))]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    return _write_corpus(tmp_path_factory.mktemp("nothing"), [])


@pytest.fixture(params=["mixed_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> Corpus:
    return request.getfixturevalue(request.param)
