"""URL filter: parts and rules against plain versions, and held-out verdicts of the models."""

import math
import random
from collections import Counter

from churnwise.llm import url_filter
from churnwise.llm.queries import URL_RULES, judge_page_urls


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r, _ in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules_equal_the_plain_version(spark, data_root, tmp_path):
    odd = [r["url"] for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").select("url").collect()]
    urls = odd + [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x", "http://com/", "http://com", "ftp://x.com?q=/",
                  "http://éa.net/es/ü?x#y", "http://a.net/es", "x://a://b.com/", "http://example.community/en/", "http://a.com#/en/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = judge_page_urls(spark, str(tmp_path)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == plain(urls[r["page_id"]]), urls[r["page_id"]]
        assert r["verdict"] == dict(URL_RULES).get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block")


def test_models_part_unseen_urls(spark):
    # Addresses made up for the test: two vocabularies, and no rule for the second half.
    rng = random.Random(2)
    good, bad = ["garden", "history", "museum", "library"], ["casino", "jackpot", "betting", "pills"]
    rows = [(i, f"http://{rng.choice(w)}-{rng.choice(w)}.{'com' if i % 2 else 'org'}/{rng.choice(w)}{rng.randrange(99)}", w is good)
            for i in range(400) for w in [good if i // 2 % 2 else bad]]
    pages = spark.createDataFrame(rows, "id long, url string, good boolean")
    rules = [(f"{w}-{v}.com/", k) for k, own in (("allow", good), ("block", bad)) for w in own for v in own]
    got = url_filter.judge_urls(pages, rules, keep=("id", "good")).where("rule IS NULL").collect()
    assert len(got) == 200
    assert sum((r["verdict"] == "allow") == r["good"] for r in got) >= 195
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_chances_equal_plain_smoothing(spark):
    grams = {"^^^a": (3, 0), "^^ab": (2, 1), "^^ac": (1, 0), "xyzb": (0, 4), "^abc": (0, 0)}
    table = spark.createDataFrame([(g, a, b) for g, (a, b) in grams.items()], "gram string, allow long, block long")

    def chance(gram, kind):
        p = 1 / url_filter.SIGNS
        for order in range(4):
            ends = Counter()
            for g, n in grams.items():
                ends[g[-order - 1:]] += n[kind]
            own = {e: n for e, n in ends.items() if e[:-1] == gram[-order - 1:-1]}
            if sum(own.values()):
                kinds = sum(n > 0 for n in own.values())
                p = (ends[gram[-order - 1:]] + kinds * p) / (sum(own.values()) + kinds)
        return p

    for r in url_filter._model(table).collect():
        assert math.isclose(r["gain"], math.log(chance(r["gram"], 0) / chance(r["gram"], 1)), rel_tol=1e-9, abs_tol=1e-12)
