import random
import re

from granary.llm.url_filter import apply_url_rules, filter_cascade, is_listed

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def plain_verdict(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, key string, verdict string")
    got = apply_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def test_longest_fitting_rule_wins(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?q#f", "http://m.example.com/en/",
        "http://example.com/en", "http://example.com?/en/", "http://example.com#/en/", "http://badexample.com/en/", "http://a.net/es/1", "http://net/fr/",
        "http://net/de/", "x://a.com:80/", "http://.com/", "http://com./", "http://a..com//en/", "http://É.com/É", "a://b.com/c://d.net/es/", "http://x.com/\nen", "h://" + "a." * 3000 + "com/" + "p" * 9000,
    ]
    check(spark, urls + urls, RULES)


def test_many_rules(spark):
    rng = random.Random(6)
    hosts = ["".join(rng.choices("abc", k=2)) for _ in range(8)]
    name = lambda: ".".join(rng.choices(hosts, k=rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))
    rules = {(name(), path()): rng.choice(["allow", "block"]) for _ in range(150)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    # Where two rules are equally long, a URL that both fit has no single answer; keep such pairs apart.
    check_urls = []
    for _ in range(2000):
        url = f"http://{name()}{path()}"
        fits = [h + p for h, p, _ in rules if re.search(rf"(://|\.){re.escape(h)}{re.escape(p)}", url) or url.split("://")[1].startswith(h + p)]
        if len({len(f) for f in fits}) == len(fits):
            check_urls.append(url)
    assert len(check_urls) > 500
    check(spark, check_urls, rules)


def test_cascade_is_exact_and_deep(spark):
    listed = spark.range(0, 3000, 3).selectExpr("cast(id as string) key")
    universe = spark.range(9000).selectExpr("cast(id as string) key")
    levels = filter_cascade(listed, universe, 9000)
    assert len(levels) > 3
    got = {r.key for r in universe.where(is_listed(universe.key, levels)).collect()}
    assert got == {str(i) for i in range(0, 3000, 3)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    none = spark.createDataFrame([(None, "/", "block")], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in apply_url_rules(pages, none).collect()] == [(None, "allow")]
    assert apply_url_rules(pages.limit(0), spark.createDataFrame(RULES, none.schema)).count() == 0
