import re
from collections import Counter
from random import Random

from tallymill.llm.url_filter import apply_url_rules
from tests.llm.support import make_df
from tests.support.plans import physical_plan

RULE_SCHEMA = "host string, path string, verdict string"


def classify_by_brute_force(host, path, rules):
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def test_nested_rules_match_brute_force_with_skewed_urls(any_spark):
    rng = Random(0)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("x/é\U0010ffff", k=4)))[: rng.randrange(6)],
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ] + [("", "/xx", "block")]
    host_path_pairs = [generate_host_and_path(4) for _ in range(600)] + [
        ("a.b", "/x")
    ] * 300
    pages_df = make_df(
        any_spark,
        "url string",
        [(f"http://{host.upper()}{path}?q=/x#/y",) for host, path in host_path_pairs],
    )
    result_df = apply_url_rules(pages_df, make_df(any_spark, RULE_SCHEMA, rules)).drop(
        "url"
    )
    assert Counter(result_df.collect()) == Counter(
        classify_by_brute_force(*pair, rules) for pair in host_path_pairs
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", physical_plan(result_df)
    )


def test_handles_edge_case_urls_rules_and_conflicting_columns(spark):
    rules = [
        ("Example.ORG", None, "allow"),
        ("example.org", "/a", "allow"),
        ("example.org", "/a", "block"),
    ]
    rules += [(None, "/", "allow"), ("org", "/", None), ("org", "/", "maybe")]
    long_path = "/a" * 200_000
    expected = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/a": ("", "", None, "block"),
        "x://example.org?/a": ("example.org", "", "example.org", "allow"),
        "x://É.Example.org/A\n#": ("É.example.org", "/A\n", "example.org", "allow"),
        "x://notexample.org/a://b": ("notexample.org", "/a://b", None, "block"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/a",
            "block",
        ),
    }
    pages_df = make_df(
        spark,
        "url string, key int, HOST int, verdict int",
        [(url, 1, 2, 3) for url in expected],
    )
    actual = apply_url_rules(
        pages_df, make_df(spark, RULE_SCHEMA, rules), default="block"
    ).collect()
    assert {row.url: row[1:] for row in actual} == {
        url: (1, *classification) for url, classification in expected.items()
    }


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    pages_df = make_df(spark, "url string", [("http://good.org@bad.org.:8080/x",)])
    result_df = apply_url_rules(
        pages_df,
        make_df(spark, RULE_SCHEMA, [("bad.org", "", "block")]),
        bare_hosts=True,
    )
    assert result_df.drop("url").collect() == [("bad.org", "/x", "bad.org", "block")]


def test_empty_tables(spark):
    pages_df = make_df(spark, "url string", [("x://a/",)])
    rules_df = make_df(spark, RULE_SCHEMA, [("a", "/", "block")])
    assert apply_url_rules(pages_df, rules_df.limit(0)).collect() == [
        ("x://a/", "a", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
