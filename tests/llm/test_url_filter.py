from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cellframe.llm import url_filter
from cellframe.llm.bloom_cascade import BloomCascade, fingerprint
from cellframe.llm.jobs import URL_RULES
from tests.llm.samples import lower_ascii, collect_row_counts

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def host_and_path(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (lower_ascii(parts[1]), parts[2]) if parts else ("", "")


def brute_force(pages, rules, block_list=()):
    expected = Counter()
    blocked = set(map(host_and_path, block_list))
    for page_id, url in pages:
        host, path = host_and_path(url)
        default_verdict = "block" if host and (host, path) in blocked else "allow"
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if (host == rule_host or host.endswith("." + rule_host))
            and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, default_verdict, 0, None))
        expected[page_id, host, path, rule, verdict] += 1
    return expected


def test_bloom_cascade_is_exact_for_known_keys(spark):
    keys_df = (
        spark.range(60_000)
        .select("id", fingerprint("id").alias("key"))
        .select("id", "key.*")
    )
    cascade = BloomCascade.build(keys_df.filter("id % 10 = 0"), keys_df, 60_000)
    ids, high, low = (column.to_numpy() for column in keys_df.toArrow().columns)
    assert (cascade.contains(high, low) == (ids % 10 == 0)).all()
    assert (
        len(cascade.levels) > 3
        and sum(level.words.nbytes for level in cascade.levels) < 2 * 6_000
    )


def test_rules_split_across_cascades_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", 120)
    rng = random.Random(5)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return "".join(rng.choices("/xy", k=rng.randrange(5)))

    rules = [
        (rng.choice(url_filter.VERDICTS), random_host(2), "/" + random_path())
        for _ in range(200)
    ]
    pages = [(i, f"http://{random_host(1)}/{random_path()}?q=/x") for i in range(1500)]
    assert collect_row_counts(
        url_filter.classify_urls(frame(pages, PAGES), frame(rules, RULES))
    ) == brute_force(pages, rules)


def test_handles_edge_case_urls_and_rules(frame):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "https://example.org",
            "https://notexample.org/es/",
            "x://org/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/É?a#b",
            "https://example.org/ES/",
            "https://example.org?x=/es/",
        ),
        "a://Ä.com/de/\n",
        *(
            "https://example.org:80/es/",
            "https://a.com/fr/://b.com/de/",
            "https://example.org/en/1" + "x" * 300_000,
        ),
    ]
    pages = [*enumerate(urls), (0, None), (None, "https://a.com/de/")]
    invalid_rules = [
        (None, "org", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "org", "/ES/"),
    ]
    rules_df = frame(URL_RULES * 2 + invalid_rules, RULES)
    colliding_cols_df = frame(pages, PAGES).withColumns(
        {name: F.lit("extra") for name in ("host", "path", "rule", "best")}
    )
    blocked_urls = [
        None,
        "",
        "ftp://EXAMPLE.org#top",
        "ftp://EXAMPLE.org#top",
        "https://example.org/ES/",
        "x://not.seen/",
    ]
    actual = collect_row_counts(
        url_filter.classify_urls(
            colliding_cols_df,
            rules_df,
            block_list=frame(list(enumerate(blocked_urls)), PAGES),
        )
    )
    assert (
        actual
        == brute_force(pages, URL_RULES, blocked_urls)
        != brute_force(pages, URL_RULES)
    )


def test_tied_rules_block_and_empty_inputs_are_valid(frame):
    page_df = frame([(1, "http://a.b/x")], PAGES)
    tied_rules_df = frame([("allow", "a.b", None), ("block", "B", "/x")], RULES)
    assert collect_row_counts(
        url_filter.classify_urls(page_df, tied_rules_df), "rule", "verdict"
    ) == {("b/x", "block"): 1}
    assert collect_row_counts(
        url_filter.classify_urls(page_df, frame([], RULES), "block"), "rule", "verdict"
    ) == {(None, "block"): 1}
    assert url_filter.classify_urls(frame([], PAGES), tied_rules_df).count() == 0
