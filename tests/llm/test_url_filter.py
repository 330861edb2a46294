import re

from wordmill.llm.url_filter import RULES, judge_urls


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for r, v in RULES for h, slash, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_verdicts_equal_a_scan_of_the_rules(spark):
    urls = [f"https://{h}{p}" for h in ("a.example.com", "WWW.Example.com", "example.com", "x.www.example.com", "com", "notexample.com", "b.example.net", "example.org", "net", "", ".com")
            for p in ("", "/", "/en", "/en/", "/en/1?x=/es/", "/es/9#top", "/fr/", "?q=/en/", "#/en/", "/EN/")]
    urls += [None, "", "example.com/en/", "a://b://c.com/en/", "http://example.com/en/\nline"] + urls[:3]
    rows = spark.createDataFrame([(i % 50, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(rows, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(got) == len(urls)
    assert {(r.url, r.host, r.path, r.rule, r.verdict) for r in got} == {(u, *expected(u)) for u in urls}


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    urls = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(urls, rules).collect()] == ["allow"]
    assert judge_urls(urls.limit(0), rules).count() == 0
