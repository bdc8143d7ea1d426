"""Archives, URL verdicts and vector search on rows made up for the tests."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm import url_reputation, vector_search, warc
from lakeloom.session import new_run_folder


def test_archives_round_trip_in_chunks(spark):
    html = ["a\r\n\r\nb", "", None, "é" * 900, "a\r\n\r\nb", "x\r\n", "\r\n\r\n", "x" * 512]
    rows = [(i, f"http://h/{i}\nx" if i else None, h, "clash") for i, h in enumerate(html)]
    path = new_run_folder(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, id string"), path, "2024-01-01T00:00:00Z", chunk_bytes=256)
    chunks = warc.read_warc(spark, path).collect()
    for i, h in enumerate(html):
        data, first = (h or "").encode(), html.index(h) if h else 1
        own = sorted((c for c in chunks if c.record_id == str(i)), key=lambda c: c.chunk_no)
        assert b"".join(c.data for c in own) == (data if first == i else b"")
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (own[0].record_type, own[0].refers_to) == (("response", None) if first == i else ("revisit", str(first)))


def test_verdicts_follow_rules_then_reputation(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/", "https://b.com", "http://notexample.com/en/x", "nothing", None, "ftp://x.net/fr/?q#f"]
    urls += [f"http://bad.org/{i}" for i in range(50)] + [f"http://good.org/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 57) for i in range(7, 100)], "page_id long, bad boolean")
    found = {r.page_id: r for r in url_reputation.filter_urls(pages, outcomes).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("b.com", "", None, found[2].verdict), ("notexample.com", "/en/x", "com/", "allow"), ("", "", None, found[4].verdict),
        ("", "", None, found[5].verdict), ("x.net", "/fr/", "net/fr/", "block")]
    assert {found[i].verdict for i in range(7, 57)} == {"block"} and {found[i].verdict for i in range(57, 107)} == {"allow"}
    assert url_reputation.filter_urls(pages.limit(0), outcomes).count() == 0


def shrunk(groups, parent, weakest=2.0, strongest=200.0):
    """Beta posteriors of groups {name: (votes, bad ones)}, by plain loops."""
    excess = room = 0.0
    for name, (n, bad) in groups.items():
        if n:
            m = parent[name]
            excess += n * (bad / n - m) ** 2 - m * (1 - m)
            room += (n - 1) * m * (1 - m)
    rho = min(max(excess / room if room else 0.0, 1 / (strongest + 1)), 1 / (weakest + 1))
    weight = 1 / rho - 1
    return {name: (weight * parent[name] + bad, weight * (1 - parent[name]) + n - bad) for name, (n, bad) in groups.items()}


def test_a_clearly_worse_host_is_blocked_and_an_unlucky_one_is_not(spark):
    """Made-up hosts: one page in ten is bad, but four in ten at one host; a new host had bad luck with its only two."""
    votes = {f"h{i}.shop{i % 7}.co.uk": (100, 8 + i % 5) for i in range(30)} | {"worse.shop3.co.uk": (200, 80), "new.org": (2, 2), "a.b.org": (0, 0), "": (5, 1)}
    rows = [(host, k < bad if k < n else None) for host, (n, bad) in votes.items() for k in range(n + 1)]
    pages = spark.createDataFrame([(i, f"x://{host}/p", "clash") for i, (host, _) in enumerate(rows)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(rows)], "page_id long, bad boolean")
    found = url_reputation.filter_urls(pages.unionAll(pages.where("page_id < 0")), outcomes, rules=())
    assert {r.host for r in found.where("verdict = 'block'").collect()} == {"worse.shop3.co.uk"} and found.count() == len(rows)

    def total(names, of):
        return {name: tuple(sum(v[k] for h, v in of.items() if names[h] == name) for k in (0, 1)) for name in set(names.values())}

    def mean(posterior):
        return {name: a / (a + b) for name, (a, b) in posterior.items()}

    domain = {h: ".".join(h.split(".")[-3 if h.endswith(".co.uk") else -2:]) for h in votes}
    suffix = {d: d.partition(".")[2] for d in domain.values()}
    domains = total(domain, votes)
    suffixes = total(suffix, domains)
    usual = (sum(b for _, b in votes.values()) + 0.5) / (sum(n for n, _ in votes.values()) + 1)
    by_suffix = mean(shrunk(suffixes, dict.fromkeys(suffixes, usual)))
    by_domain = mean(shrunk(domains, {d: by_suffix[suffix[d]] for d in domains}))
    expected = shrunk(votes, {h: by_domain[domain[h]] for h in votes})
    got = {r.host: (r.a, r.b) for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got.keys() == expected.keys() and all(np.allclose(got[h], expected[h]) for h in got)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8))]
    vectors[10:30] = [vectors[10]] * 20
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = sorted(tuple(r) for r in vector_search.search(frame, F.col("vec_id") % 20 == 0, k=5).collect())
    x = np.floor(64 * np.array(vectors, np.float32).astype(float))
    expected = []
    for q in range(0, 300, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        expected += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert found == expected
    assert vector_search.search(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
