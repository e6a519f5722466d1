"""Verdicts on URLs against plain Python, on small made-up pages and links."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stationflow.llm.url_filter import DAMPING, LIMIT, LINKS_FOLLOWED, RULES, judge_urls

SCHEMA = "page_id long, url string, html string, host string, verdict string, found int"


def split_url(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    rest = rest[:end]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def rule_for(host: str, path: str):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


def judged(pages: list[tuple], links: dict[int, list[str]]) -> list[tuple]:
    """Expected rows, by following the links of every host one after another."""
    parts = [split_url(p[1]) for p in pages]
    rules = [rule_for(*p) for p in parts]
    shown = Counter(h for h, _ in parts)
    net = {"trust": defaultdict(set), "distrust": defaultdict(set)}
    for page, (host, _) in zip(pages, parts):
        for other in links.get(page[0], []):
            if host and other != host:
                net["trust"][host].add(other)
                net["distrust"][other].add(host)
    ranks = {}
    for flow, verdict in (("trust", "allow"), ("distrust", "block")):
        counted = Counter(h for (h, _), r in zip(parts, rules) if r and r.verdict == verdict)
        travelling = {h: 1 - DAMPING for h in shown if h and counted[h] > shown[h] / 2}
        total = Counter(travelling)
        for _ in range(LINKS_FOLLOWED):
            moved = Counter()
            for host, mass in travelling.items():
                for other in net[flow][host]:
                    moved[other] += DAMPING * mass / len(net[flow][host])
            total.update(moved)
            travelling = moved
        ranks[flow] = total
    out = []
    for page, (host, path), rule in zip(pages, parts, rules):
        bad = host and ranks["distrust"][host] - ranks["trust"][host] >= LIMIT
        out.append((page[0], host, path, rule and rule.name, rule.verdict if rule else "block" if bad else "allow"))
    return out


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=str)


def test_odd_urls_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "://", "http://", "http://net", "http://a.net/x", "HTTP://A.NET/x?http://b.org/fr/", "http://internet/x",
            "http://www.EXAMPLE.net/en/x#y", "http://example.net/en", "http://example.net/EN/x", "http://badexample.com/de/x", "http://example.com/de/",
            "http://x.org/fr/?q=/", "http://x.org?/fr/", "a://b://c.net/d", "http://ÀB.net/é\nz", "http://x.net:80/", "http://x.net/" + "a/" * 50_000]
    pages = [(i, u, None, "clash", "clash", 1) for i, u in enumerate(urls)]
    pages += [pages[6], (None, "http://a.net/x", "", None, None, None)]
    rows = [tuple(r) for r in judge_urls(spark.createDataFrame(pages, SCHEMA)).collect()]
    assert in_order(rows) == in_order(judged(pages, {}))
    assert {r[0]: r[3] for r in rows}[9] == "example.net/en/"
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_trust_and_distrust_flow_along_links(spark, seed):
    rng = random.Random(seed)
    hosts = [f"bad{i}.net" for i in range(4)] + [f"good{i}.example.net" for i in range(4)] + [f"site{i}.test" for i in range(25)]
    pages, links = [], {}
    for i in range(150):
        host = rng.choice(hosts)
        links[i] = rng.sample(hosts, rng.choice([0, 1, 1, 2, 4]))
        anchors = [rng.choice(['<a href="http://{}/x">', "<A class=b HREF = '//{}'>", "<a href=https://{}?q>"]).format(rng.choice([h, h.upper()])) for h in links[i]]
        html = "<a href='/local'>" + "</a> text //no.link ".join(anchors) + "<link href='http://style.net/'>"
        pages.append((i, f"http://{host}/en/{i}", html, None, None, None))
    rows = [tuple(r) for r in judge_urls(spark.createDataFrame(pages, SCHEMA).repartition(3)).collect()]
    expected = judged(pages, links)
    assert in_order(rows) == in_order(expected)
    assert {r[4] for r in expected if r[3] is None} == {"allow", "block"}


def test_unclosed_anchors_take_linear_time(spark):
    html = "<a " * 400_000 + "<a href" + " " * 400_000 + "<a " + "href " * 200_000
    assert judge_urls(spark.createDataFrame([(1, "http://a.test/", html, None, None, None)], SCHEMA)).collect()[0]["verdict"] == "allow"
