from barworks.llm.url_filters import Rule, judge_urls, page_links

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"))


def _verdicts(spark, pages):
    pages = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(pages, page_links(pages), RULES).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    found = _verdicts(
        spark,
        [
            (1, "https://Sub.Example.NET/en/a?b#c", None),
            (2, "http://example.net/de/", None),
            (3, "http://notexample.com/de/", None),
            (4, "http://example.com/de/x://y", None),
            (5, None, None),
            (6, "example.net/en/", None),
            (7, "http://example.net", None),
            (8, "http://example.com?x=/de/", ""),
        ],
    )
    assert found == {
        1: ("sub.example.net", "/en/a", "example.net/en/", "allow"),
        2: ("example.net", "/de/", "net/", "block"),
        3: ("notexample.com", "/de/", None, "allow"),
        4: ("example.com", "/de/x://y", "example.com/de/", "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("example.net", "", None, "allow"),
        8: ("example.com", "", None, "allow"),
    }


def test_decisions_reach_aliases_and_allow_comes_first(spark):
    canonical = '<head><link rel="canonical" href="{}"></head>'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    found = _verdicts(
        spark,
        [
            (1, "http://a.org/1", refresh("http://b.org/2")),
            (2, "http://b.org/2", canonical("https://bad.net/3/?utm_source=made_up")),
            (3, "http://c.org/1", canonical("http://bad.net/9")),
            (4, "http://c.org/1?utm_medium=x", canonical("http://example.net/en/9")),
            (5, "http://d.org/x/1", canonical("2")),
            (6, "http://d.org/x/2", canonical("//bad.net/")),
            (7, "http://e.org/", canonical("/")),
        ],
    )
    assert {i: v[-1] for i, v in found.items()} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "block", 7: "allow",
    }
