import random
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pollhouse.errors import ConfigurationError
from pollhouse.llm import jobs
from pollhouse.llm.token_files import TokenFileLayout, TokenStore, tokenize
from pollhouse.llm.token_ids import get_tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples


def get_reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, jobs.END_ID] for encoding in encodings]


def test_token_files_job_matches_reference_tokenizer(spark, corpus):
    rows = sorted(corpus.rows, key=lambda row: (row[0] is not None, row[0]))
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        rows,
        get_reference_token_ids(jobs.WORD_TOKENIZER, [text or "" for _, text in rows]),
        strict=True,
    ):
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append(
            {
                "doc_id": doc_id,
                "start": offset,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        offset += len(ids)
    assert_same_rows(jobs.token_files(spark, corpus.folder), expected)


def test_tokenize_by_word_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    fragments = [
        *"aZsStT'.,!<|>=19 \n\téÉΣİẞ漢\u00a0\x1c",
        "'ll",
        "the",
        "J\u030c",
        "=\u0338",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [
        "".join(map(chr, rng.choices(range(0x41, 0x530), k=rng.randint(1, 4))))
        for _ in range(6000)
    ]
    tokenizer_path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    result_df = tokenize(
        documents(spark, enumerate(texts)), tokenizer_path, jobs.END_ID, by_word=True
    )
    assert [
        ids for _, ids in collect_sorted_tuples(result_df, "doc_id", "ids")
    ] == get_reference_token_ids(jobs.WORD_TOKENIZER, texts)


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_allows_selective_reads(spark, tmp_path, encoding, written):
    rng = random.Random(2)
    texts = [generate_text(rng, 80) for _ in range(1200)]
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    layout = TokenFileLayout(
        encoding, docs_per_file=400, row_group_bytes=16_000, page_bytes=4000
    )
    store.write(
        documents(spark, enumerate(texts)), tokenizer_path, jobs.END_ID, layout=layout
    )

    footers = [
        pq.read_metadata(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) >= 3
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds)
    assert all(
        group.column(0).has_column_index and group.column(3).has_offset_index
        for group in row_groups
    )
    assert written in row_groups[0].column(3).encodings

    expected_ids = get_reference_token_ids("byte_bpe_50k.json", texts)
    assert collect_sorted_tuples(store.documents(700, 701), "doc_id", "ids") == [
        (700, expected_ids[700]),
        (701, expected_ids[701]),
    ]
    token_slices = collect_sorted_tuples(store.token_range(5000, 5700), "start", "ids")
    assert [token for _, ids in token_slices for token in ids] == [
        token for ids in expected_ids for token in ids
    ][5000:5700]
    assert store.token_range(10**9, 10**9 + 5).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), tokenizer_path, jobs.END_ID)


def test_write_rejects_reserved_column_names_in_metadata(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        TokenStore(spark, str(tmp_path)).write(
            documents(spark, []), "unused", 1, metadata=["N_Tokens"]
        )
