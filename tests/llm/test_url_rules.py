"""URL verdicts against every rule tried on every URL."""

import random

from ordermill.llm.url_rules import Rule, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("shop.com", "/en/", "block"), Rule("www.shop.com", "/en/", "allow"), Rule("net", "", "block"), Rule("a-b.org", "/x", "block"), Rule("a-b.org", "/x1/Y", "allow")]


def expected(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best.text if best else None, best.verdict if best else "allow"


def test_verdicts_equal_all_rules_tried(spark):
    rng = random.Random(1)
    hosts = ["shop.com", "www.SHOP.com", "m.www.shop.com", "myshop.com", "com", "x.net", "net.x", "a-b.org", "b.org", "É.com", "x.net:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/x", "/x", "/x1", "/x1/Y", "/x1/Yz#t", "?u=http://a.net/", "#://x.com/en/"]
    urls = [None, "", "shop.com/en/", *(f"{rng.choice(['http', 'ftp', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(500))]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: tuple(r)[1:] for r in judge_urls(frame, RULES).collect()}
    assert rows == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(frame.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(frame, [], "block").collect()} == {"block"}
