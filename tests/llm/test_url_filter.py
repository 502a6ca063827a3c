import random
import re
from itertools import combinations

import pytest

from pollhouse.llm import jobs
from pollhouse.llm.url_filter import (
    MiningConfig,
    _match_mined_rules,
    classify_urls,
    mine_rules,
)
from tests.llm.corpus import ascii_lower, read_sample_rows
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/\n#a",
    "http://example.org/ES/1",
    "http://badexample.org/es/1",
    "http://example.org:80/es/1",
    "http://ÉCOLE.com/de/",
    "http://com/fr/",
    "a?b://x.com/de/1?next=http://example.org/es/",
    "http://" + "a." * 3000 + "org/" + "/".join(map(str, range(3000))),
]


def split_url(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (ascii_lower(match[1]), match[2]) if match else ("", "")


def tokens(url):
    parts = zip(("host", "path"), split_url(url), strict=True)
    return {
        f"{name}:{token}"
        for name, part in parts
        for token in re.findall(r"[^\W_]+", part.lower())
    }


def test_url_verdicts_applies_longest_matching_rule_without_python_udfs(
    spark, tmp_path
):
    pages = [
        *read_sample_rows("pages", "page_id", "url"),
        *enumerate(EDGE_CASE_URLS, 1000),
        *[(None, "http://a.net/es/1")] * 2,
    ]
    create_df(spark, "page_id bigint, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = jobs.url_verdicts(spark, str(tmp_path))

    def build_expected_row(page_id, url):
        host, path = split_url(url)
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in jobs.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, None))
        return {
            "page_id": page_id,
            "host": host,
            "path": path,
            "rule": rule,
            "listed": verdict,
        }

    actual_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS listed"
    )
    assert_same_rows(actual_df, [build_expected_row(*page) for page in pages])
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(3)

    def generate_labelled_url():
        site = rng.choice(["casino", "news", "shop", "blog"])
        tld = rng.choice(["com", "net"])
        topic = rng.choice(["pills", "sport", "books"])
        blocked = site == "casino" or (site, topic) == ("shop", "pills")
        return f"http://{site}.example.{tld}/{topic}/{rng.randrange(10**6)}", blocked

    labelled_urls = [generate_labelled_url() for _ in range(400)] + [
        ("http://hot.example.net/offer", True)
    ] * 2500
    config = MiningConfig(min_support=0.005, min_confidence=0.97)
    mined_rules_df = mine_rules(
        create_df(
            spark,
            "url string, blocked boolean",
            [*labelled_urls, ("http://a.b/", None)],
        ),
        config,
    )

    baskets = [(tokens(url), blocked) for url, blocked in labelled_urls]
    candidate_tokens = sorted(
        {token for basket, _ in baskets for token in basket if not token[-1].isdigit()}
    )
    expected_rules = {}
    for itemset in (
        items for size in (1, 2, 3) for items in combinations(candidate_tokens, size)
    ):
        labels = [blocked for basket, blocked in baskets if basket.issuperset(itemset)]
        meets_thresholds = (
            sum(labels) >= 0.005 * len(baskets) and sum(labels) / len(labels) >= 0.97
        )
        if meets_thresholds and not any(
            set(antecedent) < set(itemset) for antecedent in expected_rules
        ):
            expected_rules[itemset] = {
                "support": sum(labels) / len(baskets),
                "confidence": sum(labels) / len(labels),
            }
    assert ("host:shop", "path:pills") in expected_rules
    assert_same_rows(
        mined_rules_df.drop("key"),
        [
            {"tokens": list(items)} | metrics
            for items, metrics in expected_rules.items()
        ],
    )

    unseen_urls = [generate_labelled_url() for _ in range(200)] + [
        ("http://casino.org/", False),
        (None, False),
        (None, False),
    ]
    explicit_rules_df = create_df(
        spark,
        "host string, path string, verdict string",
        [("org", "/", "allow"), (None, "/", "block")],
    )
    pages_df = create_df(spark, "url string, blocked boolean", unseen_urls).selectExpr(
        "*", "0 AS verdict", "0 AS key", "0 AS host"
    )
    classified_rows = collect_sorted_tuples(
        classify_urls(pages_df, explicit_rules_df, mined_rules_df),
        "blocked",
        "verdict",
        "key",
    )
    assert classified_rows == sorted(
        (blocked, "block" if blocked else "allow", 0) for _, blocked in unseen_urls
    )


@pytest.mark.parametrize("basket_tokens", [3, 9])
def test_mines_rule_from_lowest_confidence_tokens_of_long_url(spark, basket_tokens):
    def build_url(*parts):
        return "http://site/" + "/".join(parts)

    filler_tokens = [f"{letter}{number}" for letter in "gt" for number in range(6)]
    rule_tokens = ["a", "m", "z"]
    labelled_urls = [(build_url(*filler_tokens, *rule_tokens), True)] * 10
    labelled_urls += [
        (build_url(*filler_tokens, *pair), False)
        for pair in combinations(rule_tokens, 2)
    ] * 5
    labelled_urls += [(build_url(token), False) for token in rule_tokens] * 50
    mined_rules_df = mine_rules(
        create_df(spark, "url string, blocked boolean", labelled_urls),
        MiningConfig(basket_tokens=basket_tokens),
    )
    assert [(row.tokens, row.confidence) for row in mined_rules_df.collect()] == [
        (["path:a", "path:m", "path:z"], 1.0)
    ]


def test_mines_five_token_rule_spanning_path_and_query_string(spark):
    def build_url(parts):
        return f"http://site/{'/'.join(part for part in parts if part != 'e')}?{'e' * ('e' in parts)}#e"

    labelled_urls = [
        (build_url("abcde"), True),
        *((build_url(subset), False) for subset in combinations("abcde", 4)),
    ] * 5
    pages_df = create_df(spark, "url string, blocked boolean", labelled_urls)
    mined_rules_df = mine_rules(pages_df)
    assert collect_sorted_tuples(mined_rules_df, "tokens", "confidence") == [
        (["path:a", "path:b", "path:c", "path:d", "query:e"], 1.0)
    ]
    classified_df = classify_urls(
        pages_df,
        create_df(spark, "host string, path string, verdict string", []),
        mined_rules_df,
    )
    assert (
        collect_sorted_tuples(classified_df, "blocked", "verdict")
        == [(False, "allow")] * 25 + [(True, "block")] * 5
    )


def test_very_long_blocked_url_yields_only_single_token_rules(spark):
    labelled_urls = [
        ("http://site/" + "/".join(map(str, range(1000))), True),
        ("http://site/", False),
    ] * 5
    mined_rules_df = mine_rules(
        create_df(spark, "url string, blocked boolean", labelled_urls)
    )
    assert sorted(row.tokens for row in mined_rules_df.collect()) == sorted(
        [f"path:{number}"] for number in range(1000)
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_counts_rule_matches_without_shuffling_every_url_rule_pair(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    urls_df = create_df(
        session,
        "url_tokens array<string>",
        [([*"abcdefghij", str(number)],) for number in range(1000)],
    )
    rules = [(list(items), items[0]) for items in combinations("abcdefghij", 3)]
    match_counts_df = (
        _match_mined_rules(
            urls_df, create_df(session, "tokens array<string>, key string", rules)
        )
        .groupBy("tokens")
        .count()
    )
    assert [row["count"] for row in match_counts_df.collect()] == [1000] * 120
    assert (
        0
        < count_shuffled_rows(match_counts_df._jdf.queryExecution().executedPlan())
        < 1000 * 20
    )


def test_short_and_long_urls_contribute_equally_to_rule_support(spark):
    def build_url(parts, length):
        return "http://site/" + "/".join(
            [*parts, *(f"{parts}{length}x{n}" for n in range(length - len(parts) - 1))]
        )

    lengths = (3, 63, 64, 65, 66, 500)
    labelled_urls = [
        (build_url(parts, length), parts == "ab")
        for parts in ("ab", "a", "b")
        for length in lengths
    ]
    pages_df = create_df(spark, "url string, blocked boolean", labelled_urls * 2)
    mined_rules_df = mine_rules(pages_df)
    assert collect_sorted_tuples(mined_rules_df, "tokens", "support", "confidence") == [
        (["path:a", "path:b"], 1 / 3, 1.0)
    ]
    classified_df = classify_urls(
        pages_df,
        create_df(spark, "host string, path string, verdict string", []),
        mined_rules_df,
    )
    assert (
        collect_sorted_tuples(classified_df, "blocked", "verdict")
        == [(False, "allow")] * 24 + [(True, "block")] * 12
    )


def test_blocked_urls_without_shared_tokens_yield_no_rules(spark):
    labelled_urls = [(f"http://site{number}", True) for number in range(10)]
    assert mine_rules(
        create_df(spark, "url string, blocked boolean", labelled_urls)
    ).isEmpty()


def test_url_verdicts_returns_no_rows_for_empty_table(spark, tmp_path):
    create_df(spark, "page_id bigint, url string", []).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert jobs.url_verdicts(spark, str(tmp_path)).isEmpty()
