import os

from tidemark.llm.urls import judge_urls, page_verdicts
from tidemark.sources.tables import read_table

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"


def by_hand(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    fit = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fit, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_rules_match_a_plain_version(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    urls = {r.page_id: r.url for r in read_table(spark, data, "pages").collect()}
    got = page_verdicts(spark, data).collect()
    assert len(got) == len(urls)
    for r in got:
        want = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ("allow", "block")
        assert want[3] is None or r.verdict == want[3]


def test_classifier_learns_hosts_and_odd_urls_are_judged(spark):
    """Invented URLs: casino hosts are blocked, library hosts are allowed."""
    labelled = [(f"http://{k}{i}.test/{i * 7}", v) for i in range(60) for k, v in (("casino", "block"), ("library", "allow"))]
    pages = [(1, "http://casino99.test/5"), (2, "HTTP://LIBRARY77.test/9?casino"), (3, None), (4, ""), (5, "no scheme"),
             (6, "a://b://c/d"), (7, "http://X.ORG"), (8, "http://x.org/?a"), (8, "http://x.org/?a"), (None, "http://é.org/ü#x")]
    frame = spark.createDataFrame(pages, PAGES)
    got = judge_urls(frame, spark.createDataFrame([*labelled, (None, None)], LABELLED)).collect()
    assert [r.verdict for r in got[:2]] == ["block", "allow"]
    for r, (i, url) in zip(got, pages, strict=True):
        assert (r.page_id, r.host, r.path, r.rule) == (i, *by_hand(url)[:3])
    none = spark.createDataFrame([], LABELLED)
    assert judge_urls(frame, none).first().verdict == "allow"
    assert judge_urls(frame.limit(0), none).count() == 0
