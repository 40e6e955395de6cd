"""Address rules against a plain loop over all rules. Hosts and rules are made up for the test."""

import random
import re
from collections import Counter

from furlong.llm import queries
from furlong.llm.url_rules import judge_urls


def plain(url, rules, default="allow"):
    _, found, rest = (url or "").partition("://")
    cut = re.search(r"[/?#]", rest)
    host = "".join(c.lower() if c.isascii() else c for c in (rest[:cut.start()] if cut else rest))
    path = re.split(r"[?#]", rest[cut.start():])[0] if cut else ""
    fits = []
    for h, p, verdict in rules:
        if h is None:
            continue
        h, p = "".join(c.lower() if c.isascii() else c for c in h), p or ""
        ends = [host[i:] for i in range(len(host)) if i == 0 or host[i - 1] == "."]
        if not found or not host + path:
            continue
        if "*" in h + p:
            ok = any(re.fullmatch(".*".join(map(re.escape, h.split("*"))), e, re.S) for e in ends) and re.match(
                ".*".join(map(re.escape, p.split("*"))), path, re.S)
        else:
            ok = h in ends and path.startswith(p)
        if ok:
            fits.append((-len(h + p), h + p, verdict))
    return (host, path, *(min(fits)[1:] if fits else (None, default)))


def test_rules_match_a_plain_loop(spark):
    rng = random.Random(5)
    labels, paths = ["net", "example", "a", "ads", "b-c", "é", "x1"], ["/", "/en", "/en/", "/en/a.b", "/EN/", "/é/x", "/a/*/b", "", "/*.js"]
    rules = [(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice([*paths, None]), rng.choice(["allow", "block"]))
             for _ in range(60)] + [("ads*", "/", "block"), (None, "/", "block"), ("EXAMPLE.net", "/en/", "block")]
    urls = ["http://" + "".join(rng.choice([str.upper, str])(".".join(rng.choices(labels, k=rng.randint(1, 4)))))
            + rng.choice(["", ":80", "?q=/en/", "#x"]) + rng.choice([*paths, "/en/a/c/b?x=1", "/english", "/a/x.js#y", "/\n/en"])
            for _ in range(600)]
    urls += [None, "", "no address", "://", "http://net", "http://net/", "//x://example.net/en/", "http://?a", *urls[:50]]
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)],
                                  "page long, address string, host string, verdict string").repartition(5)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge_urls(pages, table, url="address").collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page.page], rules), urls[r.page.page]
        assert r.page.host == "h" and r.page.verdict == "v"
    assert judge_urls(pages.limit(0), table, url="address").count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0), url="address", default="review").collect()} == {"review"}


def test_query_judges_every_page(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
        got = queries.page_verdicts(spark, folder).collect()
        rules = [(*r.split("/", 1), v) for r, v in (("net/", "block"), ("example.net/en/", "allow"),
                                                     ("example.com/de/", "block"), ("org/fr/", "allow"))]
        rules = [(h, "/" + p, v) for h, p, v in rules]
        assert Counter(map(tuple, got)) == Counter((p.page_id, *plain(p.url, rules)) for p in pages)
