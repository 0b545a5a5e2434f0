from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchcredit.llm.url_trust import RULES, fitting_rule, judge_pages, page_verdicts, spread, url_host, url_path


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([k for k in (rest.find(c) for c in "/?#") if k >= 0], default=len(rest))
    path = rest[cut:]
    end = min([k for k in (path.find(c) for c in "?#") if k >= 0], default=len(path))
    return "".join(c.lower() if c.isascii() else c for c in rest[:cut]), path[:end]


def rule_for(host, path):
    best = None
    for rule, verdict in RULES:
        name, rest = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest) and (best is None or len(rule) > len(best[0])):
            best = (rule, verdict)
    return best


URLS = [
    None, "", "no scheme", "http://", "://", "HTTP://A.Example.ORG/es/1?x#y", "http://example.org", "http://example.org/en/12", "http://notexample.org/es/1",
    "a://b://c/d", "http://X.com/de/?q", "http://x.com?/fr/", "http://x.com/fr/#a", "http://org/", "http://É.net/\n/x", "http://u:p@h.com:80/de/1",
]


def test_hosts_paths_and_rules(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string").select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    for r in df.withColumn("found", fitting_rule(F.col("host"), F.col("path"), RULES)).collect():
        assert (r.host, r.path) == parts(r.url)
        assert (tuple(r.found) if r.found else None) == rule_for(r.host, r.path)


def test_scores_match_power_iteration(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "a", 2), ("d", "c", 1)]
    links += [("b", "h0", 1), *((f"h{k}", f"h{k + 1}", 1) for k in range(30))]  # a long chain
    seeds = [("trust", "a", 2.0), ("trust", "d", 2.0), ("distrust", "c", 1.0)]
    got = spread(spark.createDataFrame(seeds, "kind string, host string, seed double"), spark.createDataFrame(links, "source string, target string, pages long"))
    got = {(r.kind, r.host): r.score for r in got.collect()}
    for kind, start in (("trust", {"a": 0.5, "d": 0.5}), ("distrust", {"c": 1.0})):
        steps = [(s, t, n) if kind == "trust" else (t, s, n) for s, t, n in links]
        out = defaultdict(int)
        for s, _, n in steps:
            out[s] += n
        scores = dict(start)
        for _ in range(300):
            new = defaultdict(float, {h: 0.15 * x for h, x in start.items()})
            for s, t, n in steps:
                new[t] += 0.85 * scores.get(s, 0) * n / out[s]
            scores = new
        for host, score in scores.items():
            assert got.get((kind, host), 0) == pytest.approx(score, abs=1e-6)


def test_distrust_reaches_who_links_to_blocked_hosts(spark):
    pages = [
        (1, "http://bad.com/de/1", "", 0), (2, "http://good.org/x", "see fine.net", 0), (3, "http://fine.net/a", None, 0),
        (4, "http://shady.net/a", "<a href='//bad.com/x'>", 0), (5, "http://alone.net/", "", 0), (5, "http://alone.net/", "", 0), (None, None, None, None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host long")
    got = judge_pages(df).collect()
    assert len(got) == len(pages)
    verdicts = {r.host: r.verdict for r in got}
    assert verdicts == {"bad.com": "block", "good.org": "allow", "fine.net": "allow", "shady.net": "block", "alone.net": "allow", "": "allow"}
    assert judge_pages(df.limit(0)).count() == 0


def test_distrust_reaches_who_links_to_any_kind_of_host(spark):
    hosts = ["bad.com:8080", "10.0.0.7", "my_bad.com", "Éa.com", "bad.xn--p1ai", "[::1]:80"]
    rules = [(f"{h.lower() if h.isascii() else h}/", "block") for h in hosts]
    pages = [(k, f"http://{h}/de/1", "") for k, h in enumerate(hosts)]
    pages += [(100 + k, f"http://from{k}.net/", f"<a href={q}{scheme}//{h}/x{q}>") for k, (h, q, scheme) in enumerate(zip(hosts, ["'", '"', ""] * 2, ["http:", "", "HTTPS:"] * 2))]
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {p[0]: "block" for p in pages}


def test_all_pages_are_judged(spark, data_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    rows = page_verdicts(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(urls)
    for r in rows:
        found = rule_for(*parts(urls[r.page_id]))
        assert r.rule == (found and found[0])
        assert r.verdict == found[1] if found else r.verdict in ("allow", "block")
