"""Archives and url verdicts, on pages made up for the test."""

import hashlib
import uuid

from feedvault.llm.archives import read_archives, write_archives
from feedvault.llm.url_filter import judge_urls, propagate
from feedvault.session import work_dir

PAGES = "page_id long, url string, html string, digest string"


def test_archives_hold_each_payload_once(spark):
    long, odd = "é" * 60, "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n" + "b" * 100
    rows = [(1, "http://a/\r\nX: y", long, ""), (2, None, long, ""), (3, "", "short", ""), (4, "", "short", ""), (5, "", None, ""), (None, "", odd, ""), (7, "", odd, ""), (8, "", odd, "")]
    folder = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    refers = {2: 1, 8: 7}
    want = {(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in refers else "response", refers.get(i)) for i, _, h, _ in rows}
    got = [tuple(r) for r in read_archives(spark, folder).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_rules_first_then_the_links(spark):
    rules = spark.createDataFrame([("allow", "good.org", "/"), ("block", "bad.org", "/"), ("allow", "bad.org", "/fine/"), ("block", "bad.org", "/fine/")], "verdict string, host string, path string")
    link = lambda host: f'<a href="https://{host}/x">'
    rows = [(1, "http://WWW.good.org/a?b", link("friend.net"), ""), (2, "http://bad.org/a", "", ""), (3, "http://friend.net", "", ""),
            (4, "http://shady.net/p#q", link("BAD.org"), ""), (5, None, None, ""), (6, "no url", "", ""), (7, "x://bad.org/fine/", "", ""), (8, "x://notbad.org/", "", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert got == {
        1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("bad.org", "/a", "bad.org/", "block"), 3: ("friend.net", "", None, "allow"),
        4: ("shady.net", "/p", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("bad.org", "/fine/", "bad.org/fine/", "block"), 8: ("notbad.org", "/", None, "allow")}


def test_a_verdict_does_not_depend_on_the_number_of_pages(spark):
    rules = spark.createDataFrame([("block", "net", "/es/")], "verdict string, host string, path string")
    link = '<a href="http://bad.net/">'
    one = [("http://a.net/es/1", ""), *[(f"http://a.net/en/{k}", "") for k in range(4)], *[(f"http://bad.net/es/{k}", "") for k in range(4)], ("http://bad.net/en/", ""),
           *[(f"http://fan{k}.org/", link) for k in range(9)]]
    for times in (1, 20):
        rows = [(k, url, html, "") for k, (url, html) in enumerate(one * times)]
        got = {(r.host, r.path[:4], r.verdict) for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
        assert got == {("a.net", "/es/", "block"), ("a.net", "/en/", "allow"), ("bad.net", "/es/", "block"), ("bad.net", "/en/", "block"), *[(f"fan{k}.org", "/", "block") for k in range(9)]}


def test_distrust_reaches_hosts_many_links_away(spark):
    rules = spark.createDataFrame([("block", "h0.org", "/")], "verdict string, host string, path string")
    rows = [(k, f"http://h{k}.org/", f'<a href="http://h{k - 1}.org/">' if k else "", "") for k in range(15)] + [(15, "http://other.org/", "", "")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert got == {k: "block" if k < 15 else "allow" for k in range(16)}


def test_ranks_equal_a_plain_pagerank_and_spare_siblings(spark):
    flows = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("d", "c", 1.0), ("bad", "sub1", 1.0)]
    hosts, trusted, blocked = ["a", "b", "c", "d", "bad", "sub1", "sub2"], {"a"}, {"bad", "d"}

    def walks(starts):
        rank = dict.fromkeys(hosts, 0.0)
        for _ in range(200):
            out = {h: sum(n for s, _, n in flows if s == h) for h in hosts}
            rank = {h: 0.3 * (h in starts) + 0.7 * sum(rank[s] * n / out[s] for s, t, n in flows if t == h) for h in hosts}
        return rank

    every, good, bad = walks(set(hosts)), walks(trusted), walks(blocked)
    table = spark.createDataFrame([(*f, way) for f in flows for way in (True, False)], "source string, target string, links double, forward boolean")
    seeds = spark.createDataFrame([(h, float(h in trusted), float(h in blocked)) for h in hosts], "host string, trusted double, blocked double")
    for r in propagate(table, seeds, tolerance=1e-9).collect():
        assert abs(r.trust - good[r.host] / every[r.host]) < 1e-6 and abs(r.distrust - bad[r.host] / every[r.host]) < 1e-6

    rules = spark.createDataFrame([("block", f"s{k}.home.net", "/") for k in range(9)], "verdict string, host string, path string")
    rows = [(k, f"http://s{k}.home.net/", "", "") for k in range(10)] + [(10, "http://home.net/", "", "")]
    assert {r.page_id for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect() if r.verdict == "allow"} == {9, 10}
    assert judge_urls(spark.createDataFrame([], PAGES), rules).collect() == []
