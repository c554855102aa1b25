import pytest

from airtally.llm.queries import URL_RULES, url_verdicts
from airtally.llm.url_filter import Rule, filter_urls
from tests.compare import assert_matches_definition
from tests.llm.samples import make_edge_case_documents, collect_edge_case_results

# Synthetic URLs mapped to their expected (rule, verdict).
CASES = {
    "http://shop.com/": ("com/", "allow"),
    "http://shop.com": (None, "allow"),
    "http://example.com/en/": ("example.com/en/", "block"),
    "http://example.com/en": ("com/", "allow"),
    "http://example.com/english/": ("com/", "allow"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://notexample.com/en/": ("com/", "allow"),
    "HTTP://A.B.Example.COM/en/x?y#z": ("example.com/en/", "block"),
    "http://m.www.example.com/en/x": ("www.example.com/en/", "allow"),
    "x://net/es/?u=http://shop.com/": ("net/es/", "block"),
    "http://É.net/fr/\n": ("net/fr/", "block"),
    "http://a.net?/es/": (None, "allow"),
    "http://a.net//es/": (None, "allow"),
    "http://user@a.net.:8080/es/": (None, "block"),
    "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000: ("net/es/", "block"),
    "example.com/en/": (None, "allow"),
    "://": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@pytest.mark.parametrize("rules_per_trie", [100, 2])
def test_longest_matching_rule_takes_precedence(spark, rules_per_trie):
    verdicts_df = filter_urls(
        make_pages(spark, CASES), URL_RULES, rules_per_trie=rules_per_trie
    )
    rows_by_url = {row.url: row for row in verdicts_df.collect()}
    assert {url: (row.rule, row.verdict) for url, row in rows_by_url.items()} == CASES
    assert rows_by_url["http://É.net/fr/\n"][2:4] == ("É.net", "/fr/\n")
    assert rows_by_url[None][2:4] == rows_by_url["example.com/en/"][2:4] == ("", "")


def test_ties_resolve_to_block_and_rules_match_partial_path_segments(spark):
    rules = [
        Rule("block", "A.org", "/ad"),
        Rule("allow", "a.org", "/ad"),
        Rule("allow", "a.org"),
    ]
    urls = ["x://a.org/adverts/1", "x://a.org/a/ad", "x://a.org", "x://b.org/"]
    rows = sorted(
        filter_urls(make_pages(spark, urls), rules, default="block").collect()
    )
    assert [row.verdict for row in rows] == ["block", "allow", "allow", "block"]
    with pytest.raises(ValueError, match="not a usable rule"):
        filter_urls(make_pages(spark, urls), [Rule("deny", "a.org")])


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(
        filter_urls(make_edge_case_documents(spark), [], url_col="text")
    )
    assert {row[-4:] for row in rows} == {("", "", None, "allow")}


def test_query_matches_reference_definition(spark, typical, tmp_path):
    make_pages(spark, CASES).toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (typical, tmp_path):
        assert_matches_definition(
            url_verdicts(spark, data_dir), data_dir, "url_verdicts"
        )
