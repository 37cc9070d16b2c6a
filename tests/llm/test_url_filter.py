import os

from compare import assert_same_rows, duckdb_rows
from equimeans.llm.url_filter import PAGE_VERDICTS_SQL, judged, page_verdicts

RULES = [
    ("com/", "allow"),
    ("Example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("example.com/en/a", "allow"),
    ("net", "block"),
    ("net", "allow"),
    ("b.org/", "allow"),
    ("org/xy", "block"),
    (None, "block"),
    ("/en/", "block"),
]

#: Made up for the tests: odd, malformed and missing URLs.
URLS = [
    "http://example.com/en/b", "https://EXAMPLE.com/en/about?x=1", "http://www.example.com/en/", "http://notexample.com/en/",
    "http://a.www.example.com/en/b", "http://example.com", "http://example.com/EN/b", "http://com/", "x.net/en/", "ftp://x.net?u=http://example.com/en/",
    "http://net#/en/", "http:///en/", "", None, "http://a\nb.com/e\nn/", "http://.com/", "http://example.com./en/", "http://b.org/xyz",
    "http://c.b.org/x", "http://" + "a." * 3000 + "com/" + "b/" * 3000, "http://example.com/en/b",
]


def brute_force(url, rules):
    rest = (url or "").partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    found = []
    for rule, verdict in rules:
        name, slash, below = (rule or "").partition("/")
        name = name.lower()
        if host and name and (host == name or host.endswith("." + name)) and path.startswith(slash + below):
            found.append((len(rule), len(name), name + slash + below, verdict))
    return host, path, *(max(found)[2:] if found else (None, "allow"))


def test_verdicts_match_brute_force(spark):
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(URLS)], "page_id long, url string, rule string, block string")
    found = judged(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert found.columns == ["page_id", "url", "block", "host", "path", "rule", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {k: brute_force(u, RULES) for k, u in enumerate(URLS)}


def test_a_long_list_is_joined_exactly(spark, monkeypatch):
    import equimeans.llm.url_filter as url_filter

    # So few blocks that nearly every place passes the filter.
    monkeypatch.setattr(url_filter, "BLOCKS", 2)
    monkeypatch.setattr(url_filter, "SENT_ENTRIES", 10)
    listed = spark.range(3000).selectExpr("concat('h', id, '.org/p', id % 7, '/') as rule", "'block' as verdict")
    pages = spark.range(6000).selectExpr("id as page_id", "concat('http://www.h', id, '.org/p', id % 5, '/x') as url")
    found = {r.page_id for r in judged(pages, listed).where("verdict = 'block'").collect()}
    assert found == {k for k in range(3000) if k % 7 == k % 5}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [r.verdict for r in judged(pages, none).collect()] == ["allow"]
    assert judged(pages.limit(0), none).count() == 0


def test_page_verdicts_match_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = page_verdicts(spark, base)
    columns, expected = duckdb_rows(PAGE_VERDICTS_SQL, base, ["pages"])
    assert found.columns == columns
    assert_same_rows([tuple(r) for r in found.collect()], expected)
