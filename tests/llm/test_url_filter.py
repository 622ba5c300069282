import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from briefsmith.llm import queries, urls
from briefsmith.llm.components import connected_components
from briefsmith.llm.url_filter import apply_url_rules, rule_table
from tests.helpers import (
    evaluate,
    make_df,
    in_order,
    get_physical_plan,
    read_table_rows,
    collect_sorted_rows,
)
from tests.llm.cases import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def reference_verdict(page_id, url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(suffix + prefix), suffix + prefix, verdict)
        for verdict, suffix, prefix in RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    edge_case_urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://ORG",
            "http://org/",
            "x://a.ÉXAMPLE.org/es/",
        ),
        *(
            "HTTP://Www.Example.ORG/es/1?q#f",
            "http://notexample.org/es/",
            "http://example.org/ES/",
        ),
        *("http://example.org/en/12", "http://example.org:80/es/", "http://a.com?/de/"),
        *(
            "http://a.com/de/",
            "http://a.com/fr/?u=http://b.com/de/",
            "\nq://.com/de/\n",
        ),
        "http://" + "a." * 20_000 + "com/de/" + "b" * 50_000,
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(edge_case_urls)]
    rows += [
        rows[7],
        (None, "http://com/de/", "<p " * 50_000),
        (7, None, "<!--" * 50_000),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    verdicts_df = apply_url_rules(pages_df, rule_table(spark, RULES)).drop("blocked_by")
    assert collect_sorted_rows(verdicts_df) == in_order(
        reference_verdict(*row[:2]) for row in rows
    )


def test_sample_verdicts_match_reference_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.filter_urls(spark, sample_dir).drop("blocked_by")
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    pages = read_table_rows(sample_dir, "pages")
    assert collect_sorted_rows(verdicts_df) == in_order(
        reference_verdict(row["page_id"], row["url"]) for row in pages
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = "<META content='0; URL=//hop.test/1' HTTP-EQUIV=refresh>"
    rows = [
        (1, "http://a.test/", make_canonical_link("https://shop.com/de/x")),
        (2, "http://b.test/", meta_refresh),
        (
            3,
            "http://shop.com/de/y",
            make_canonical_link("http://c.test/page?utm_source=mail"),
        ),
        (4, "https://C.test:443/page#top", None),
        (5, "http://fine.org/", make_canonical_link("http://a.test")),
        (
            6,
            "http://d.test/",
            f"<!-- {make_canonical_link('http://a.test/')} --><script>{meta_refresh}</script>",
        ),
        (7, "http://e.test/", make_canonical_link("http://other.org/")),
        (8, "http://c.test/page?id=2", '<link rel="stylesheet" href="http://a.test/">'),
    ]
    hops = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(1, 6)]
    redirect_rows = [
        *hops,
        ("http://hop.test/6", "http://a.test/"),
        (None, "http://e.test/"),
    ]
    redirects_df = make_df(spark, "source string, target string", redirect_rows)
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, rows), rule_table(spark, RULES), redirects_df
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "rule", "verdict", "blocked_by"
    ) == [
        (1, None, "block", "com/de/"),
        (2, None, "block", "com/de/"),
        (3, "com/de/", "block", "com/de/"),
        (4, None, "block", "com/de/"),
        (5, "org/", "allow", None),
        *((page_id, None, "allow", None) for page_id in (6, 7, 8)),
    ]


def test_handles_tied_rules_invalid_rules_and_empty_tables(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "http://a.test/x", ""), (2, "http://b.test", "")]
    )
    rules = [
        ("block", "a.test", "/"),
        ("allow", "a.test", "/"),
        ("block", "B.test", None),
    ]
    rules += [("block", None, "/x"), (None, "a.test", "/x"), ("maybe", "a.test", "/x")]
    verdicts_df = apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, rules))
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("b.test", "block"),
    ]
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, rule_table(spark, [])), "verdict")
        == [("allow",)] * 2
    )
    assert (
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA, []), rule_table(spark, RULES)
        ).collect()
        == []
    )


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/b/c/d?q"
    references = "e ./e/ ../e?x=/.. ../../../e /e/./f/.. //b.test/e ?r .. x:y".split()
    resolved = evaluate(
        spark, urls.resolve_url(F.lit(base_url), F.col("x")), references
    )
    assert resolved == [urljoin(base_url, reference) for reference in references]


def test_connected_components_match_reference(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, n) for n in range(2000, 3000)),
        (5, 5),
        (None, 6),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    components = {}
    for edge in edges:
        merged = set().union(
            *(components.get(node, {node}) for node in edge if node is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in sorted(components.items())
        if node > min(component)
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )
