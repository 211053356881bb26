import random
import re

from tests.llm.support import lower_ascii, table, with_conflicting_columns
from tests.support import assert_same_table, sort_rows, collect_sorted_rows
from tidemark.llm.queries import url_verdicts
from tidemark.llm.url_rules import apply_url_rules
from tidemark.plans.catalog import load_reference_sql

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == "block",
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_sample_verdicts_match_reference_sql(sample):
    result = sample.run(url_verdicts)
    assert_same_table(
        result, sample.sql(load_reference_sql(url_verdicts)).to_arrow_table()
    )
    assert len(set(result["rule"].to_pylist())) == 5


def test_nested_rules_and_edge_case_urls_match_brute_force(spark, slicing):
    # All URLs are synthetic test data.
    rng = random.Random(5)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def generate_path() -> str:
        return rng.choice(["", "/" + "".join(rng.choices("xy/\U0010ffff", k=3))])

    rules = [
        (generate_host(), generate_path()[: n % 4], rng.choice(["allow", "block"]))
        for n in range(70)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(300)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.É/X",
        "x://a?u=http://ab/x",
        "x://a/" + "x" * 10**5,
    ]
    pages = [*enumerate(urls), *[(None, "http://a.a/x")] * 40]
    result = apply_url_rules(
        with_conflicting_columns(table(spark, pages, PAGES)),
        with_conflicting_columns(table(spark, rules, RULES)),
        bare_hosts=False,
    )
    assert collect_sorted_rows(result) == sort_rows(
        (id_, *brute_force_verdict(url, rules)) for id_, url in pages
    )


def test_matching_ignores_ports_userinfo_and_incomplete_rules(spark):
    urls = [
        "http://me@Bad.test.:80",
        "http://bad.test@fine.test/",
        "http://notbad.test/",
    ]
    rules = [
        ("BAD.test", None, "block"),
        (None, "/", "block"),
        ("fine.test", "/", None),
    ]
    result = apply_url_rules(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES)
    )
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_handles_empty_pages_or_rules(spark):
    pages = table(spark, [(1, "x://a/")], PAGES)
    rules = table(spark, [("a", "/", "allow")], RULES)
    default_verdicts = apply_url_rules(pages, rules.limit(0), default="block")
    assert collect_sorted_rows(default_verdicts) == [(1, "a", "/", None, "block")]
    assert apply_url_rules(pages.limit(0), rules).collect() == []
