"""Tests for URL filtering against hand-computed cases and brute-force rule matching."""

import random

from blockflow.llm.queries import CRAWL_RULES
from blockflow.llm.url_filter import apply_url_rules
from tests.llm.support import sort_rows, pages, uses_python_udf
from tests.support import create_df, collect_sorted_rows

RULES_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}


def test_crawl_rules_handle_edge_case_urls(spark):
    cases = [
        (
            1,
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://blog.example.com/en/",
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://blog.example.com/en/",
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (2, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (3, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (4, "http://example.com/en", "example.com", "/en", "com/", "allow"),
        (5, "http://example.com?to=/en/", "example.com", "", None, "allow"),
        (6, "://net/es/x://y", "net", "/es/x://y", "net/es/", "block"),
        (7, "http://É.A.net:80/fr/\n", "É.a.net:80", "/fr/\n", None, "allow"),
        (8, "example.net/es/", "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            10,
            f"x://{'a.' * 9000}net/fr/{'b/' * 9000}",
            f"{'a.' * 9000}net",
            f"/fr/{'b/' * 9000}",
            "net/fr/",
            "block",
        ),
    ]
    result_df = apply_url_rules(
        pages(spark, [(*case[:2], None) for case in cases]),
        create_df(spark, CRAWL_RULES, **RULES_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )
    assert not uses_python_udf(result_df)


def test_shuffle_join_handles_hash_prefix_collisions_and_tied_rules(
    spark, without_broadcasts
):
    rng = random.Random(5)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )

    def generate_path(max_length):
        return ("/" + "".join(rng.choices("xy/", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(4))
        for _ in range(200)
    ]
    urls = [(page_id, generate_host(5), generate_path(7)) for page_id in range(600)]

    def get_expected_match(url_host, url_path):
        matches = [
            (len(host + path), len(host), verdict == "block", host + path, verdict)
            for verdict, host, path in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        return max(matches)[3:] if matches else (None, "block")

    raw_rules = [(verdict, host.upper(), path or None) for verdict, host, path in rules]
    invalid_rules = [
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    pages_df = pages(
        spark, [(page_id, f"https://{host}{path}", "") for page_id, host, path in urls]
    )
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, raw_rules + invalid_rules, **RULES_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert collect_sorted_rows(result_df) == [
        (*url, *get_expected_match(*url[1:])) for url in urls
    ]


def test_uses_default_verdict_without_rules(spark):
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a.org/", "")]), create_df(spark, [], **RULES_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(1, "a.org", "/", None, "allow")]
