import hashlib
import random
import re
import string

from pollhouse.llm import jobs
from pollhouse.llm.secret_scan import find_common_identifiers, find_secrets
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_sorted_tuples

# All credentials in this file are fake test values.
EDGE_CASE_TEXTS = [
    'é😀 PassWord" := x, token = "0123456789abcdef0123" API_KEY:abcdefghijkl apikey=abcdefghijk',
    "token=secret: abcdefghijklmnop, ſecret=abcdefghijklmnop, toKen=abcdefghijklmnop",
    "AKIAAKIA0123456789 AKIA0123456789ABC 0123456789abcde 0123456789abcdef",
]
CODE_TEMPLATE = """def connect(settings):
    client = StorageClient(settings.endpoint, timeout=settings.request_timeout)
    %s
    return client.open_session(retries=3)
"""


def compute_base_metrics(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(
                assignment_pattern, text or "", re.ASCII | re.IGNORECASE
            )
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    digest = hashlib.sha256(
        ",".join(":".join(map(str, span)) for span in spans).encode()
    ).hexdigest()
    return {"doc_id": doc_id, "base_sha256": digest} | {
        f"n_{kind}": len(matches[kind]) for kind in matches
    }


def find_novel_strings(spark, texts, identifiers=()):
    rows = collect_sorted_tuples(
        find_secrets(
            documents(spark, enumerate(texts)).selectExpr("*", "0 AS secrets"),
            identifiers,
        )
    )
    return [
        [text[span.start : span.end] for span in spans if span.kind == "novel"]
        for _, text, spans in rows
    ]


def test_job_finds_baseline_spans(spark, corpus):
    result_df = jobs.secret_spans(spark, corpus.folder)
    assert_same_rows(
        result_df.drop("spans", "n_novel"),
        [compute_base_metrics(*row) for row in corpus.rows],
    )
    assert result_df.filter("n_novel = 0 AND sha2(spans, 256) != base_sha256").isEmpty()


def test_handles_short_matches_case_folding_and_code_points(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.secret_spans(spark, str(tmp_path)).drop("spans", "n_novel")
    assert_same_rows(
        result_df, [compute_base_metrics(*row) for row in enumerate(EDGE_CASE_TEXTS)]
    )


def test_detects_random_keys_only_in_sensitive_contexts(spark):
    rng = random.Random(10)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 64))
        )
        for _ in range(100)
    ]
    sensitive_templates = [
        "Authorization: Bearer {0}",
        "signingKey({0!r})",
        "db://me:{0}@host",
        "pwd={0}  # was pwd={0}",
    ]
    lines = [sensitive_templates[i % 4].format(key) for i, key in enumerate(keys)]
    assert list(
        map(set, find_novel_strings(spark, [CODE_TEMPLATE % line for line in lines]))
    ) == [{key} for key in keys]
    assert not any(
        find_novel_strings(
            spark, [CODE_TEMPLATE % f"monkey_image = {key!r}" for key in keys]
        )
    )


def test_detects_short_keys_next_line_keys_and_pem_blocks(spark):
    rng = random.Random(19)
    # Fake keys generated from random characters.
    alphabet = string.ascii_letters + string.digits
    lengths = [12, 15, 24, 64, 64, 64, 7, 64]
    short_key, bearer_token, next_line_key, *pem_lines, non_secret = (
        "".join(rng.choices(alphabet, k=length)) for length in lengths
    )
    pem_template = "\n".join(
        [
            "-----BEGIN {0}-----",
            *pem_lines,
            "-----END {0}-----",
            "and so on, " * 5,
            non_secret,
        ]
    )
    texts = [
        f"pwd={short_key}",
        f"Bearer {bearer_token}",
        f"api_key:\n  {next_line_key}",
        *map(pem_template.format, ["PRIVATE KEY", "IMAGE"]),
    ]
    assert find_novel_strings(spark, texts) == [
        [short_key],
        [bearer_token],
        [next_line_key],
        [*pem_lines[:2], "\n".join(pem_lines[2:])],
        [],
    ]


def test_ignores_compressible_identifiers_and_placeholders(spark):
    lines = [
        "auth = get_default_account_credential()",
        "session = createConnectionFactoryInstance()",
        "key = 'xxxxxxxxxxxxxxxxxxxxxxxx'",
        "key = settings.request_timeout",
        "quuxZorbleFrobnitz = 1; auth = quuxZorbleFrobnitz",
        "# the key is internationalisation",
    ]
    assert find_novel_strings(spark, [CODE_TEMPLATE % line for line in lines]) == [
        []
    ] * len(lines)


def test_corpus_identifiers_prime_the_compressor(spark):
    texts = [
        "auth = quuxZorbleFrobnitz",
        "call(quuxZorbleFrobnitz, only_once) kJ8sd7Hq2LmZx0Pw",
        "kJ8sd7Hq2LmZx0Pw",
    ]
    identifiers = find_common_identifiers(documents(spark, enumerate(texts)))
    assert identifiers == ["quuxZorbleFrobnitz"]
    assert find_novel_strings(spark, texts[:1]) == [identifiers]
    assert find_novel_strings(spark, texts[:1], identifiers) == [[]]
