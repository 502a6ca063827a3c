"""Detect secrets in text and code using regex patterns and a compression-based novelty score.

Identifiers and phrases share substrings with the surrounding code or with common identifiers, so they add
few bytes to a Zstandard stream primed with both. High-entropy strings such as keys add many, and are
reported when they appear in a sensitive context, such as after ``Authorization:`` or in a PEM key block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.batches import SliceWorker, normalize_text, with_computed_columns

NOVEL = "novel"

# Secret kind -> (regex, capture group to check, minimum group length). The reported span is the full match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Keywords that mark the following text as sensitive.
SENSITIVE_WORDS = """
    apikey auth authorization bearer cookie credential key pass passphrase passwd password private pwd salt secret
    session signature token
""".split()

# Words commonly used in identifiers and placeholders.
NAME_WORDS = """
    access account address admin application args attribute base buffer build builder cache callback certificate
    change check class client column config configuration connection content context controller count create current
    custom data database decode default delete development digest directory dummy element encode encrypted encryption
    endpoint entry environ environment error event example expiration expired factory field file filter format from
    function generate generator get handler hash header helper here identifier index input insert instance internal
    invalid item length list load local location login manager message method missing model name number object
    options output params parse path placeholder prefix primary process production profile project properties provider
    public random read redacted refresh replace repository request required reset resource response result sample
    security server service settings storage store string system table test this type update user username utils valid
    validate value variable verify version with write your
""".split()

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{%d,}[A-Za-z0-9+/_-]={0,2}"
_COMPOUND_NAME_PATTERN = (
    r"\b[A-Za-z][A-Za-z]?[a-z]{0,20}+(?:(?:_[a-z]|[A-Z])[a-z]{2,20}+){1,7}+\b"
)
_NAME_PART_PATTERN = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
_URL_USER_PATTERN = r"://[^\s/:@]*:"
_VALUE_PREFIX_PATTERN = r"""(?:[:=]\s*|["'] *)\Z"""
_PEM_BLOCK_PATTERN = r"(?s)BEGIN(?<=----BEGIN|--- BEGIN) ([A-Z0-9 ]++)-{4}(.*?)(?=-{4} ?(?:BEGIN|END) |\Z)"
_SHORT_LAST_LINE_PATTERN = r"\s++[A-Za-z0-9+/]{1,%d}={0,2}(?=\s*+-{4,5} ?END )"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("novelty", pa.float64()),
    ]
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for compression-based secret detection.

    Candidates need at least ``min_length`` characters and must add at least ``threshold`` compressed bytes
    per character. A sensitive keyword applies if it is within ``reach`` characters before the candidate,
    including line breaks. A keyword in a ``-----BEGIN`` line applies to the whole block. The compressor is
    primed with ``surroundings`` characters of context on each side.
    """

    min_length: int = 12
    threshold: float = 0.6
    reach: int = 48
    surroundings: int = 1024


def find_common_identifiers(documents: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top ``limit`` camelCase and snake_case identifiers by document frequency (minimum two).

    Only identifiers made of words qualify, so a widely copied leaked key is not treated as a common identifier.
    """
    identifiers = F.array_distinct(
        F.regexp_extract_all(normalize_text(), F.lit(_COMPOUND_NAME_PATTERN), 0)
    )
    counts_df = (
        documents.select(F.explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return [row.name for row in counts_df.orderBy(F.desc("count"), "name").take(limit)]


def find_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    novelty_config: NoveltyConfig | None = None,
) -> DataFrame:
    """Add or replace ``secrets`` with the spans detected in the full ``text``, sorted by start, then by kind order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. ``PATTERNS`` matches
    are leftmost and non-overlapping within a kind. Spans of kind ``novel`` are added unless pattern
    matches fully cover them, with their ``novelty`` in bytes per character. ``identifiers`` extend the
    built-in compression dictionary. Rows are scanned independently, so duplicate rows and null IDs
    pass through. Null or empty text has no spans.
    """

    def create_worker() -> SliceWorker:
        scanner = _SecretScanner(identifiers, novelty_config or NoveltyConfig())
        return lambda texts: {"secrets": scanner.scan(texts)}

    schema = (
        "secrets array<struct<kind string, start bigint, end bigint, novelty double>>"
    )
    return with_computed_columns(documents, schema, create_worker, normalize_text())


class _SecretScanner:
    def __init__(self, identifiers: Sequence[str], config: NoveltyConfig) -> None:
        self._settings = config
        self._candidates = re.compile(_CANDIDATE_PATTERN % (config.min_length - 2))
        self._short_last_line = re.compile(
            _SHORT_LAST_LINE_PATTERN % (config.min_length - 1)
        )
        self._sensitive = {*SENSITIVE_WORDS, *(f"{word}s" for word in SENSITIVE_WORDS)}
        case_variants = (
            f"_{word}_{word.upper()}_{word.title()}"
            for word in NAME_WORDS + SENSITIVE_WORDS
        )
        content = " ".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in PATTERNS.items():
            for row_index, text in _iter_matching_texts(texts, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                spans_by_row[row_index] += [
                    (kind, *match.span(), None)
                    for match in matches
                    if len(match[group]) >= min_length
                ]
        for row_index, text in _iter_matching_texts(
            texts, "(?i)" + "|".join([*SENSITIVE_WORDS, _URL_USER_PATTERN])
        ):
            spans_by_row[row_index] += list(
                self._novel_spans(text, spans_by_row[row_index])
            )
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            pa.list_(_SPAN_TYPE),
        )

    def _novel_spans(self, text: str, pattern_spans: list[tuple]) -> Iterator[tuple]:
        covered_mask = bytearray(len(text))
        for _, start, end, _ in pattern_spans:
            covered_mask[start:end] = b"\1" * (end - start)
        key_block_mask = bytearray(len(text))
        for pem_block in re.finditer(_PEM_BLOCK_PATTERN, text):
            if self._has_sensitive_word(pem_block[1]):
                key_block_mask[pem_block.start(2) : pem_block.end(2)] = b"\1" * len(
                    pem_block[2]
                )
        for start, end in map(re.Match.span, self._candidates.finditer(text)):
            if key_block_mask[start] and (
                last_line := self._short_last_line.match(text, end)
            ):
                end = last_line.end()
            if 0 in covered_mask[start:end] and self._is_sensitive(
                text, start, end, bool(key_block_mask[start])
            ):
                if (
                    novelty := self._novelty(text, start, end)
                ) >= self._settings.threshold:
                    yield NOVEL, start, end, novelty

    def _is_sensitive(
        self, text: str, start: int, end: int, in_key_block: bool
    ) -> bool:
        """Return whether the candidate is a URL password, or a non-prose string in a key block or after a sensitive keyword."""
        prefix = text[max(0, start - self._settings.reach) : start]
        if text.startswith("@", end) and re.search(rf"{_URL_USER_PATTERN}\Z", prefix):
            return True
        is_word = (
            text[start + 1 : end].replace("-", "").isalpha()
            and text[start + 1 : end].islower()
        )
        is_value = re.search(_VALUE_PREFIX_PATTERN, prefix)
        line_prefix = prefix.rpartition("\n")[2]
        if (
            prefix.endswith(":")
            and text.startswith("//", start)
            or is_word
            and not is_value
        ):
            return False
        # Keywords on earlier lines apply only to a value or a line's first token, not to identifiers within the next statement.
        is_continuation = is_value or not re.search(r"\w", line_prefix)
        return in_key_block or self._has_sensitive_word(
            prefix if is_continuation else line_prefix
        )

    def _has_sensitive_word(self, text: str) -> bool:
        return not self._sensitive.isdisjoint(
            map(str.lower, re.findall(_NAME_PART_PATTERN, text))
        )

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that the candidate adds to its context."""
        candidate = text[start:end]
        context_size = self._settings.surroundings
        context = f"{text[end : end + context_size]}\n{text[max(0, start - context_size) : start]}"
        # A nearby declaration should lower an identifier's score, but a duplicated key must still score high.
        if not re.fullmatch(r"(?:[_.]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+))++", candidate):
            context = context.replace(candidate, "")
        baseline_size, combined_size = (
            len(self._compressor.compress(payload.encode()))
            for payload in (context, context + candidate)
        )
        return (combined_size - baseline_size) / len(candidate)


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs that match the pattern. Prefiltering with Arrow is far faster than with ``re``."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )
