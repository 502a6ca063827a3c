import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from pollhouse.errors import ConfigurationError
from pollhouse.llm import bpe, jobs, token_ids
from pollhouse.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_job_matches_tiktoken_and_round_trips_text(spark, corpus):
    lines = (
        Path(token_ids.get_tokenizer_path(jobs.BYTE_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    reference_encoder = build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )

    def build_expected_row(doc_id, text):
        ids = reference_encoder.encode_ordinary(text or "")
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }

    assert_same_rows(
        jobs.byte_bpe_round_trip(spark, corpus.folder),
        [build_expected_row(*row) for row in corpus.rows],
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_on_ties_stale_merges_and_unreachable_tokens(
    seed, monkeypatch
):
    monkeypatch.setattr(token_ids, "_MEMO_BYTES", 5000)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab ", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    encoder = bpe.Vocabulary(ranks).new_encoder()
    reference_encoder = build_tiktoken_encoder(ranks)
    for _ in range(20):
        texts = ["".join(rng.choices("aaab ", k=rng.randint(0, 60))) for _ in range(20)]
        assert token_ids.unpack_ids(encoder(pa.array(texts))).to_pylist() == list(
            map(reference_encoder.encode_ordinary, texts)
        )


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = [b"key%d" % i for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert set(table.find([b"", *(key + b"!" for key in keys)])) == {-1}
    assert len(table.find([])) == 0


def test_round_trip_overwrites_colliding_columns(spark):
    vocabulary = bpe.Vocabulary(SINGLE_BYTE_RANKS | {b"in": 256})
    df = documents(spark, enumerate(EDGE_CASE_TEXTS)).selectExpr(
        "*", "1 AS IDS", "2 AS decoded"
    )
    result_df = bpe.decode(bpe.encode(df, vocabulary, verify=True), vocabulary)
    assert result_df.columns == ["doc_id", "text", "ids", "round_trips", "decoded"]
    expected = [
        (doc_id, (text or "").encode(), True)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "decoded", "round_trips") == expected
    )


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 300], None, [104, None], [257], [-1], [9999], []]
    df = create_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = collect_sorted_tuples(
        bpe.decode(df, bpe.Vocabulary(SINGLE_BYTE_RANKS | {b"ey": 300})), "n", "decoded"
    )
    assert [value for _, value in decoded] == [
        b"hey",
        None,
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ConfigurationError):
        bpe.Vocabulary({b"a": 0})
