"""URL filtering by allowlist/blocklist rules, falling back to association rules mined from labelled URLs.

Uses only Spark expressions, joins and MLlib's FP-growth; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.sql import identifier, literal
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import max_row_per_key
from pollhouse.session import Materializer, empty_dataframe, materialize, scratch_tables

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS_COLUMNS = ["host", "path"]
_TOKENIZED_COLUMNS = [*_ADDRESS_COLUMNS, "_query"]
_MINED_RULE_SCHEMA = (
    "tokens array<string>, key string, support double, confidence double"
)
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
_MAX_INLINE_TOKENS = 64


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. A rule's support is the fraction of all labelled URLs that it correctly blocks.

    A rule may have any number of tokens. Since n co-occurring tokens produce 2^n frequent itemsets,
    FP-growth finds itemsets of up to ``seed_tokens`` tokens from baskets of at most
    ``basket_tokens``, and larger itemsets are generated from those. Both sizes affect performance
    only: the mined rules are the same for any values.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9
    basket_tokens: int = 9
    seed_tokens: int = 3


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add or replace ``host`` and ``path``, parsed from ``url``; both are empty if it is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path then runs up to a ``?`` or ``#``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _AFTER_SCHEME, group), F.lit(""))
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )


def match_listed_rules(addresses: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``host`` and ``path`` that matches a listed rule.

    ``listed_rules`` has the columns ``host``, ``path`` and ``verdict``, and may be of any size. A rule
    matches its host and all subdomains if its path is a prefix of the URL's. The longest rule takes
    precedence, with ties going to block over allow. Rules containing a null are ignored.
    """
    rules = listed_rules.selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    matches = (
        lookup(
            addresses.select(
                *_ADDRESS_COLUMNS, F.explode(F.array_distinct(domains)).alias("domain")
            ),
            rules,
            ["domain"],
        )
        .filter("startswith(path, prefix)")
        .selectExpr(*_ADDRESS_COLUMNS, "domain || prefix AS rule", "verdict")
    )
    return max_row_per_key(
        matches, _ADDRESS_COLUMNS, "length(rule)", "verdict = 'block'", "rule"
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig | None = None
) -> DataFrame:
    """Mine URL token itemsets that predict ``blocked``, from rows with that label and a ``url``.

    Returns each rule's sorted ``tokens``, its ``support`` and ``confidence``, and its rarest token as
    the index ``key``. A rule is pruned if a subset of it is already a rule. Unlabelled rows are
    ignored, duplicate rows each count, and the result is empty if there are too few labels.
    """
    spark = labelled_urls.sparkSession
    config = config or MiningConfig()
    with scratch_tables(spark, "url-rules") as materializer:
        examples = materializer(
            _with_url_parts(
                labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL")
            )
            .groupBy(*_TOKENIZED_COLUMNS)
            .agg(F.expr("count(*) AS urls"), F.expr("count_if(blocked) AS blocked"))
            .transform(_with_tokens)
        )
        url_count, blocked_count = examples.agg(
            F.zeroifnull(F.sum("urls")), F.zeroifnull(F.sum("blocked"))
        ).first()
        min_blocked = max(1, config.min_count, config.min_support * url_count)
        if blocked_count < min_blocked:
            return empty_dataframe(spark, _MINED_RULE_SCHEMA)
        token_counts = materializer(
            _sum_url_counts(
                examples.withColumn("key", F.explode("url_tokens")), "key"
            ).filter(f"blocked >= {min_blocked}")
        )
        baskets = materializer(_build_baskets(examples, token_counts, config))
        frequent_itemsets = (
            FPGrowth(minSupport=(min_blocked - 0.5) / max(baskets.count(), min_blocked))
            .fit(baskets)
            .freqItemsets
        )
        candidates = materializer(
            _index(
                frequent_itemsets.filter(f"size(items) <= {config.seed_tokens}"),
                token_counts,
            )
        )
        meets_confidence = f"blocked / urls >= {config.min_confidence}D"

        def count_frequent_itemsets(itemsets: DataFrame) -> DataFrame:
            return _sum_url_counts(
                _match_mined_rules(examples, itemsets), *itemsets.columns
            ).filter(f"blocked >= {min_blocked}")

        itemset_counts = materializer(
            _prune_redundant_itemsets(
                materializer(count_frequent_itemsets(candidates)), meets_confidence
            )
        )
        frontier = itemset_counts.filter(
            f"size(tokens) = {config.seed_tokens} AND NOT {meets_confidence}"
        )
        while not frontier.isEmpty():
            supersets = count_frequent_itemsets(
                _generate_candidates(frontier, token_counts, materializer)
            )
            supersets = materializer(
                supersets.filter("urls < urls_of_part").drop("urls_of_part")
            )
            itemset_counts, frontier = itemset_counts.unionByName(
                supersets
            ), supersets.filter(f"NOT {meets_confidence}")
        metric_exprs = (
            f"blocked / {url_count} AS support",
            "blocked / urls AS confidence",
        )
        return materialize(
            itemset_counts.filter(meets_confidence).selectExpr(
                "tokens", "key", *metric_exprs
            ),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, the best ``mined_rule`` with its ``confidence``, and a ``verdict``.

    A matching listed rule determines the verdict. Otherwise it is block if a mined rule matches and
    allow if none does, so null or malformed URLs are allowed. Mined rules are ranked by confidence,
    then support. Each input row yields one output row, duplicates included, and input columns that
    share a name with an output column are replaced. Each distinct address is evaluated only once.
    """
    parsed = _with_url_parts(
        pages.select(
            *(
                identifier(name)
                for name in pages.columns
                if name.lower() not in _OUTPUT_COLUMNS
            )
        )
    )
    addresses = parsed.select(*_ADDRESS_COLUMNS).distinct()
    url_parts = parsed.select(*_TOKENIZED_COLUMNS).distinct()
    matches = _match_mined_rules(
        _with_tokens(url_parts),
        mined_rules.select("tokens", "key", "support", "confidence"),
    ).selectExpr(
        *_TOKENIZED_COLUMNS,
        "array_join(tokens, ' & ') AS mined_rule",
        "confidence",
        "support",
    )
    best_matches = max_row_per_key(
        matches, _TOKENIZED_COLUMNS, "confidence", "support", "mined_rule"
    ).drop("support")
    classified = lookup(
        parsed, match_listed_rules(addresses, listed_rules), _ADDRESS_COLUMNS, "left"
    )
    classified = lookup(classified, best_matches, _TOKENIZED_COLUMNS, "left")
    verdict = "coalesce(verdict, if(mined_rule IS NULL, 'allow', 'block')) AS verdict"
    columns = (identifier(name) for name in parsed.columns if name != "_query")
    return classified.selectExpr(*columns, "rule", verdict, "mined_rule", "confidence")


def _with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``_query``, the query string between ``?`` and any ``#``."""
    return with_host_and_path(pages).withColumn(
        "_query", F.coalesce(F.regexp_extract("url", _AFTER_SCHEME, 3), F.lit(""))
    )


def _with_tokens(addresses: DataFrame) -> DataFrame:
    """Add ``url_tokens``: the distinct alphanumeric tokens, each prefixed with its source (host, path or query)."""

    def tokenize(column: str) -> str:
        raw_tokens = (
            f"regexp_extract_all(lower({column}), {literal(r'[\p{L}\p{N}]+')}, 0)"
        )
        return f"transform({raw_tokens}, _run -> '{column.lstrip('_')}:' || _run)"

    return addresses.withColumn(
        "url_tokens",
        F.expr(f"array_distinct({' || '.join(map(tokenize, _TOKENIZED_COLUMNS))})"),
    )


def _sum_url_counts(examples: DataFrame, *keys: str) -> DataFrame:
    return examples.groupBy(*keys).agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    )


def _build_baskets(
    examples: DataFrame, token_counts: DataFrame, config: MiningConfig
) -> DataFrame:
    """Build ``items`` baskets from each blocked URL's frequent tokens, covering every subset of size ``seed_tokens``.

    A token that is a rule by itself cannot be part of a longer rule, so it gets its own basket.
    """
    blocked_tokens = examples.filter("blocked > 0").select(
        *_TOKENIZED_COLUMNS, "blocked", F.explode("url_tokens").alias("key")
    )
    frequent_tokens = token_counts.selectExpr(
        "key", f"if(blocked / urls >= {config.min_confidence}D, key, NULL) AS alone"
    )
    weighted_baskets = (
        lookup(blocked_tokens, frequent_tokens, ["key"])
        .groupBy(*_TOKENIZED_COLUMNS, "blocked", "alone")
        .agg(F.expr("sort_array(collect_list(key)) AS whole"))
        .groupBy("whole")
        .agg(F.sum("blocked").alias("blocked"))
    )
    return (
        _build_covering_baskets(
            weighted_baskets, config.basket_tokens, config.seed_tokens
        )
        # Explode counts into batches of 1000, then into single rows, to spread a hot URL across tasks.
        .selectExpr("items", "explode(sequence(blocked, 1, -1000)) AS remaining")
        .hint("rebalance")
        .selectExpr(
            "explode(array_repeat(items, int(least(remaining, 1000)))) AS items"
        )
    )


def _build_covering_baskets(
    df: DataFrame, basket_size: int, subset_size: int
) -> DataFrame:
    """Split each ``whole`` array into ``items`` of up to ``basket_size``, covering every subset of ``subset_size`` tokens.

    The array is chunked, and each basket combines ``subset_size`` chunks; a short array yields a single
    basket. Tokens may co-occur in several baskets, so counts taken from them are upper bounds.
    """
    chunk_size = max(1, basket_size // subset_size)
    num_chunks = f"greatest(int(ceil(size(whole) / {chunk_size})), {subset_size})"
    df = df.selectExpr("*", "slice(whole, 1, 0) AS items", "-1 AS chunk")
    for remaining_chunks in range(subset_size, 0, -1):
        df = df.withColumn(
            "chunk",
            F.expr(f"explode(sequence(chunk + 1, {num_chunks} - {remaining_chunks}))"),
        )
        df = df.withColumn(
            "items",
            F.expr(f"items || slice(whole, chunk * {chunk_size} + 1, {chunk_size})"),
        )
    return df.drop("whole", "chunk")


def _prune_redundant_itemsets(
    itemset_counts: DataFrame, meets_confidence: str
) -> DataFrame:
    """Drop itemsets with a proper subset that satisfies ``meets_confidence`` or matches exactly the same URLs.

    If any superset of such an itemset is a rule, a smaller itemset is a rule too.
    """
    subsets = _match_mined_rules(
        itemset_counts.selectExpr("tokens AS url_tokens", "urls AS urls_of_whole"),
        itemset_counts,
    )
    redundant = subsets.filter(
        f"tokens != url_tokens AND ({meets_confidence} OR urls = urls_of_whole)"
    )
    return itemset_counts.join(
        redundant.selectExpr("url_tokens AS tokens"), "tokens", "anti"
    )


def _generate_candidates(
    frontier: DataFrame, token_counts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Generate (k+1)-itemsets whose k-subsets are all in ``frontier``, with the minimum subset count as ``urls_of_part``."""
    prefixes = frontier.selectExpr(
        "slice(tokens, 1, size(tokens) - 1) AS stem", "element_at(tokens, -1) AS ending"
    )
    subsets = (
        lookup(prefixes, prefixes.selectExpr("stem", "ending AS added"), ["stem"])
        .filter("ending < added")
        .selectExpr("stem || array(ending, added) AS items")
        .selectExpr(
            "items",
            "explode(transform(items, _item -> array_remove(items, _item))) AS tokens",
        )
    )
    candidates = materializer(
        lookup(subsets, frontier.select("tokens", "urls"), ["tokens"])
        .groupBy("items")
        .agg(F.count("*").alias("parts"), F.min("urls").alias("urls_of_part"))
        .filter("parts = size(items)")
    )
    return materializer(
        _index(candidates, token_counts).join(
            candidates.selectExpr("items AS tokens", "urls_of_part"), "tokens"
        )
    )


def _index(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each itemset by its rarest token, so that a common token such as ``com`` maps to few rules."""
    members = itemsets.selectExpr(
        "sort_array(items) AS tokens", "explode(items) AS key"
    )
    return (
        lookup(members, token_counts, ["key"])
        .groupBy("tokens")
        .agg(F.expr("min_by(key, struct(urls, key)) AS key"))
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each URL's tokens in the inverted index and keep the rules whose tokens all occur in the URL.

    A URL has far more candidate rules than tokens. Each exploded token therefore carries its URL row, so
    candidate pairs are filtered locally and never shuffled. Very long URLs carry a hash instead and
    are joined back to their rules afterwards, since a copy per token would take quadratic space.
    """
    is_short = F.size("url_tokens") <= _MAX_INLINE_TOKENS
    key = F.explode("url_tokens").alias("key")
    short_url_candidates = lookup(
        urls.filter(is_short).select("*", key), rules, ["key"]
    )
    long_urls = urls.filter(~is_short).withColumn("url_hash", F.xxhash64("url_tokens"))
    probes = (
        long_urls.select("url_hash", "url_tokens").distinct().select("url_hash", key)
    )
    long_url_candidates = lookup(
        long_urls, lookup(probes, rules, ["key"]).distinct(), ["url_hash"]
    ).drop("url_hash")
    return short_url_candidates.unionByName(long_url_candidates).filter(
        "size(array_except(tokens, url_tokens)) = 0"
    )
