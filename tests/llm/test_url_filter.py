import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.frames import create_literal_df
from martwright.llm.queries import URL_RULES, url_verdicts
from martwright.llm.statements import URL_VERDICTS_SQL
from martwright.llm.url_filter import Rule, RuleTrie, classify_urls, parse_rules
from tests.llm.support import add_conflicting_columns, get_executed_plan
from tests.support import assert_rows_equal

# These URLs are synthetic test data.
CASES = [
    (
        "https://WWW.Example.ORG/es/a?x=/en/#y",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
    (
        "http://example.org/en/123/x",
        "example.org",
        "/en/123/x",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("x://com/fr/http://b.com/de/", "com", "/fr/http://b.com/de/", "com/fr/", "allow"),
    (
        "http://a.com/de/" + "x/" * 50_000,
        "a.com",
        "/de/" + "x/" * 50_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
HOSTS = st.lists(st.sampled_from("ab"), min_size=1, max_size=3).map(".".join)
PATHS = st.text("ab/", max_size=5)


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string")


def test_sample_matches_sql_without_shuffle(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    assert "Exchange" not in get_executed_plan(
        verdicts_df
    ) and "html" not in get_executed_plan(verdicts_df)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        assert_rows_equal(verdicts_df, conn.sql(URL_VERDICTS_SQL).to_arrow_table())


@pytest.mark.parametrize("rules_per_trie", [100, 2])
def test_classifies_edge_case_urls(spark, rules_per_trie):
    pages_df = add_conflicting_columns(
        make_pages_df(
            spark, [(page_id, case[0]) for case in CASES for page_id in (1, 1, None)]
        )
    )
    expected = [(page_id, *case[1:]) for case in CASES for page_id in (1, 1, None)]
    assert_rows_equal(
        classify_urls(pages_df, URL_RULES, rules_per_trie=rules_per_trie), expected
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.builds(Rule, st.sampled_from(["allow", "block"]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_matches_brute_force(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    assert RuleTrie(rules).match(host, path) == longest_match


def test_parses_and_validates_rules():
    lines = ["# ads", "", "block Ads.net", "allow a.org/x/"]
    assert list(parse_rules(lines)) == [
        ("block", "Ads.net", ""),
        ("allow", "a.org", "/x/"),
    ]
    assert RuleTrie(parse_rules(lines)).match("x.ads.net", "").verdict == "block"
    with pytest.raises(ValueError):
        RuleTrie([Rule("maybe", "a.org")])


def test_empty_rules_and_empty_input(spark):
    assert_rows_equal(
        classify_urls(make_pages_df(spark, [(1, "a://b/c")]), [], default="block"),
        [(1, "b", "/c", None, "block")],
    )
    assert classify_urls(make_pages_df(spark, []), URL_RULES).isEmpty()
