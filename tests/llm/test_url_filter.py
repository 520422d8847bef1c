"""Tests for URL filtering, checked against a brute-force match of every rule to every URL. Hosts are fictitious."""

import random
import re

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.llm import url_filter
from tideload.llm.url_filter import filter_urls


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_local_df(spark, enumerate(urls), "page_id int, url string")
    return filter_urls(
        pages_df,
        create_local_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


@pytest.mark.parametrize("prefix_bytes, broadcast", [(4, "10m"), (1, "-1")])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, settings, monkeypatch, prefix_bytes, broadcast
):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", prefix_bytes)
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rng = random.Random(0)

    def generate_host_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(depth)))

    rules = [
        (*generate_host_path(4), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    host_paths = [generate_host_path(6) for _ in range(1500)]

    def get_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (host, path, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (host, path, None, "allow")
        )

    result_df = run_url_filter(
        spark,
        [
            f"http://{host.replace('a', 'A')}{path}?to=://b/x"
            for host, path in host_paths
        ],
        rules,
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        get_expected_row(*host_path) for host_path in host_paths
    ]
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_physical_plan(result_df)
    )


def test_rules_also_apply_to_browser_normalized_url(spark):
    urls = [
        "http://me@bad.test:8080/x",
        "http://bad.test./",
        "http://bad.test#top",
        "bad.test/x",
        None,
    ]
    result_df = run_url_filter(
        spark, urls, [("BAD.test", "/", "block"), (None, "/", "block")]
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        ("me@bad.test:8080", "/x", None, "block"),
        ("bad.test.", "/", None, "block"),
        ("bad.test", "", None, "block"),
        *[("", "", None, "allow")] * 2,
    ]


def test_uses_default_without_rules_and_rejects_unknown_verdicts(spark):
    assert (
        run_url_filter(spark, ["http://a.test/"], [], default="block").first().verdict
        == "block"
    )
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [("a.test", "/", None)])
