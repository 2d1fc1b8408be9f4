import random

import pytest
from pyspark.sql.functions import lit

from tablewright.errors import InputError
from tablewright.llm.url_filters import classify_urls, create_rules_table
from tablewright.operators.frames import inline_table
from tests.support import to_multiset

# All hosts and URLs in this module are synthetic.
RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return inline_table(spark, zip(urls), "url string")


def test_matches_brute_force_with_prefix_collisions_and_skewed_host(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(min_labels, 4))
        )
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*generate_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    targets = [generate_host_and_path(1) for _ in range(1_000)] + [
        (rules[0][0], f"/x/{i}") for i in range(3_000)
    ]

    def brute_force_classify(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        return (
            (host, path, best[0] + best[1], best[2])
            if best
            else (host, path, None, "block")
        )

    urls_df = pages(spark, (f"https://{host}{path}?q=/x" for host, path in targets))
    classified_df = classify_urls(
        urls_df,
        inline_table(spark, rules, RULES_SCHEMA),
        default="block",
        prefix_bytes=1,
    )

    assert to_multiset(classified_df.drop("url")) == to_multiset(
        brute_force_classify(*target) for target in targets
    )


def test_handles_edge_case_rows(spark):
    rules = [
        ("SITE.test", None, "block"),
        *[("site.test", "/ok", "allow")] * 2,
        (None, "/", "block"),
        ("", "", "block"),
    ]
    long_url = f"http://{'a.' * 100_000}site.test/ok{'/b' * 100_000}"
    cases = [
        (None, None, "allow"),
        ("", None, "allow"),
        *[("x://Site.Test", "site.test", "block")] * 2,
    ]
    cases.append((long_url, "site.test/ok", "allow"))
    colliding_columns_df = pages(spark, [url for url, *_ in cases]).withColumns(
        {name: lit(0) for name in ("host", "Rule", "prefix")}
    )

    classified_df = classify_urls(
        colliding_columns_df, inline_table(spark, rules, RULES_SCHEMA)
    )

    assert to_multiset(
        classified_df.select("url", "rule", "verdict", "prefix")
    ) == to_multiset((*case, 0) for case in cases)


def test_empty_tables(spark):
    assert (
        classify_urls(
            pages(spark, []), create_rules_table(spark, [("a", "/", "block")])
        ).collect()
        == []
    )
    assert to_multiset(
        classify_urls(pages(spark, ["x://a/"]), create_rules_table(spark, []))
    ) == to_multiset([("x://a/", "a", "/", None, "allow")])


@pytest.mark.parametrize(
    "rule", [("a", "/", None), ("a", "no-slash", "block"), ("a/b", "/", "block")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(InputError, match="a rule needs"):
        classify_urls(pages(spark, []), inline_table(spark, [rule], RULES_SCHEMA))
