"""Tests longest-match URL rules and verdict propagation to aliases on synthetic pages and hosts."""

import pytest

from lakemart.errors import ParameterError
from lakemart.llm import queries, queries_sql
from lakemart.llm.url_filters import ALLOW, BLOCK, classify_pages, create_rule_table
from tests.llm.corpora import table, with_colliding_columns
from tests.support import (
    PYTHON_OPERATORS,
    assert_matches_sql,
    assert_rows,
    executed_plans,
    find_operators,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_canonical_link_html(target_url: str) -> str:
    return f'<head><link href="x.css" rel="stylesheet"><LINK href="{target_url}" REL=canonical></head>'


def make_meta_refresh_html(target_url: str) -> str:
    return f"<meta charset=utf-8><meta content='0; URL={target_url}' http-equiv='Refresh'/>"


def pages(spark, *rows: tuple):
    return table(
        spark, PAGE_SCHEMA, [(page_id, *row) for page_id, row in enumerate(rows)]
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://a.b.Example.COM/en/1?x#y": (
            "a.b.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://x.net:80/es/1": ("x.net:80", "/es/1", None, ALLOW),
        "://net/fr/\n://b/": ("net", "/fr/\n://b/", "net/fr/", BLOCK),
        "http://É.org#/a": ("É.org", "", None, ALLOW),
        "example.com/en/1": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, None) for url in expected] * 2
    rules = create_rule_table(spark, queries.URL_RULES)
    classified = classify_pages(
        with_colliding_columns(table(spark, PAGE_SCHEMA, rows)), rules
    )
    assert_rows(
        classified.select("host", "path", "rule", "verdict"), *[*expected.values()] * 2
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(
    spark, at_any_size
):
    rules = [
        (BLOCK, "Bad.test", "/"),
        (ALLOW, "good.test", ""),
        (BLOCK, "site.test", "/ads/"),
    ]
    rules += [(BLOCK, "tie.test", "/"), (ALLOW, "tie.test", "/")]
    inert_tags_html = f"<!-- {make_canonical_link_html('//bad.test/')} --><script>'{make_meta_refresh_html('//bad.test/')}'</script>"
    cases = [
        ("http://mirror.test/a", make_canonical_link_html("https://bad.test/a"), BLOCK),
        ("https://MIRROR.test/a#top", None, BLOCK),
        (
            "http://hop.test/",
            "x" * 1_000_000 + make_meta_refresh_html("//mirror.test/a"),
            BLOCK,
        ),
        (
            "http://bad.test/b",
            make_meta_refresh_html("http://moved.test/b?p=1&amp;q=2"),
            BLOCK,
        ),
        ("http://moved.test/b?p=1&q=2", "", BLOCK),
        ("http://moved.test/b?p=2", "", ALLOW),
        ("http://site.test/news/1", make_canonical_link_html("../ads/./1"), BLOCK),
        ("http://site.test/news/2", make_canonical_link_html("/ads/2"), BLOCK),
        ("http://site.test/news/3", make_canonical_link_html("ads/3"), ALLOW),
        ("http://short.test/x", "", BLOCK),
        ("http://bad.test/c", make_canonical_link_html("http://good.test/c"), BLOCK),
        ("http://copy.test/c", make_canonical_link_html("http://bad.test/c"), ALLOW),
        ("http://good.test/c", "", ALLOW),
        ("http://quoting.test/", inert_tags_html, ALLOW),
        ("http://bad.test/d", make_canonical_link_html("mailto:a@b.test"), BLOCK),
        ("http://other.test/d", make_canonical_link_html("mailto:a@b.test"), ALLOW),
        ("http://tie.test/", "", ALLOW),
        (None, make_canonical_link_html("http://bad.test/"), ALLOW),
        *(
            (
                f"http://farm{n}.test/",
                make_canonical_link_html("http://bad.test/hub"),
                BLOCK,
            )
            for n in range(100)
        ),
    ]
    redirect_chain = [
        "http://short.test/x",
        "http://unseen.test/1",
        "http://bad.test/z",
        None,
    ]
    redirects = table(
        spark,
        "url string, target string",
        zip(redirect_chain, redirect_chain[1:], strict=False),
    )
    with executed_plans(spark) as plans:
        pages_df = pages(spark, *(case[:2] for case in cases))
        classified = sorted(
            classify_pages(
                pages_df, create_rule_table(spark, rules), redirects
            ).collect()
        )
    assert [
        (case[0], row.verdict) for case, row in zip(cases, classified, strict=True)
    ] == [(url, verdict) for url, _, verdict in cases]
    assert (classified[2].rule, classified[2].alias_rule) == (None, "bad.test/")
    assert (
        classified[0].alias_class
        == classified[2].alias_class
        != classified[3].alias_class
    )
    assert not find_operators(plans, PYTHON_OPERATORS)


def test_default_verdict_empty_input_and_invalid_rules(spark):
    page_df = pages(spark, ("http://a.test/", ""))
    assert_rows(
        classify_pages(page_df, create_rule_table(spark, []), default=BLOCK).select(
            "verdict"
        ),
        (BLOCK,),
    )
    assert_rows(
        classify_pages(pages(spark), create_rule_table(spark, queries.URL_RULES))
    )
    for rule in (("deny", "a.test", "/"), (BLOCK, None, "/")):
        with pytest.raises(ParameterError):
            classify_pages(page_df, create_rule_table(spark, [rule]))


def test_query_matches_sql(spark, odd_dir):
    classified = queries.url_verdicts(spark, odd_dir).drop("alias_class", "alias_rule")
    assert_matches_sql(classified, odd_dir, queries_sql.VERDICTS_OF_UNLINKED_PAGES)
