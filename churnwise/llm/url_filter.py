"""Allow or block URLs by host and path rules, else by character models of both kinds.

URLs that a rule decides are the examples.  Two Markov models, of accepted and of
rejected URLs, give the chance of each character after the three before it; where
those were never seen, shorter contexts speak.  A URL is judged by the mean
difference of the log chances over its characters, against a threshold that is set
on examples which the models have not seen.

Characters are folded to 33 signs, so the models have at most 33 ** 4 rows and can
be sent to every executor, whatever the number of URLs.

A null URL, or one without ``://``, has an empty host and path, fits no rule and is
judged like any other.  Repeated rows are judged alike.  Without examples of both
kinds every other URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.store import stored

ORDER = 3
SIGNS = 33
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL, without query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict; null where none fits.

    A rule such as ``example.com/en/`` fits its host and all subdomains.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(urls: DataFrame, *columns: str | Column) -> DataFrame:
    """Each character of the folded URLs with the three before it."""
    signs = F.translate(F.lower(F.concat("host", "path")), "123456789", "000000000")
    signs = F.concat(F.lit("^" * ORDER), F.regexp_replace(signs, "[^a-z0./-]", "_"), F.lit("$"))
    places = F.explode(F.sequence(F.lit(1), F.length("signs") - ORDER))
    return (urls.select(*columns, signs.alias("signs")).withColumn("at", places)
            .select(*[c for c in columns if isinstance(c, str)], F.expr(f"substring(signs, at, {ORDER + 1})").alias("gram")))


def _model(grams: DataFrame) -> DataFrame:
    """``gram, gain``: log chance among accepted less that among rejected URLs, by Witten-Bell smoothing."""
    chances = grams.withColumns({"p_allow": F.lit(1.0 / SIGNS), "p_block": F.lit(1.0 / SIGNS)})
    for order in range(ORDER + 1):
        end = F.expr(f"right(gram, {order + 1})")
        ends = grams.groupBy(end.alias("end")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        before = ends.groupBy(F.expr(f"left(end, {order})").alias("context")).agg(
            *[F.sum(f"n_{k}").alias(f"all_{k}") for k in ("allow", "block")],
            *[F.count(F.when(F.col(f"n_{k}") > 0, 1)).alias(f"kinds_{k}") for k in ("allow", "block")])
        known = ends.join(F.broadcast(before), F.expr(f"left(end, {order})") == F.col("context"))
        chances = chances.join(F.broadcast(known), end == F.col("end")).select("gram", "allow", "block", *[
            F.when(F.col(f"all_{k}") > 0, (F.col(f"n_{k}") + F.col(f"kinds_{k}") * F.col(f"p_{k}"))
                   / (F.col(f"all_{k}") + F.col(f"kinds_{k}"))).otherwise(F.col(f"p_{k}")).alias(f"p_{k}")
            for k in ("allow", "block")])
    return chances.select("gram", (F.log("p_allow") - F.log("p_block")).alias("gain"))


def _threshold(scored: DataFrame) -> float | None:
    """The mean gain that parts accepted from rejected examples best, each kind counting alike."""
    bins = {r["bin"]: (r["allow"], r["block"]) for r in scored.where("tested AND rule IS NOT NULL").groupBy(
        F.round(F.greatest(F.lit(-5), F.least(F.lit(5), F.col("score"))) * 50).alias("bin")).agg(
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("ruled") == "block", 1)).alias("block")).collect()}  # 501 bins at most
    allow, block = (sum(v[i] for v in bins.values()) for i in (0, 1))
    if not allow or not block:
        return None
    best, below_allow, below_block = (-1.0, 0.0), 0, 0
    for place in sorted(bins):
        best = max(best, ((allow - below_allow) / allow + below_block / block, (place - 0.5) / 50))
        below_allow, below_block = below_allow + bins[place][0], below_block + bins[place][1]
    return best[1]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of every row with ``host, path, rule, verdict, score``."""
    host, path = host_and_path(F.col(url))
    urls = pages.select(*[F.col(c).alias(f"key_{i}") for i, c in enumerate(keep)], host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "*", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("tested")).drop("found")
    learn = [F.when(~F.col("tested") & (F.col("ruled") == k), 1).otherwise(0).alias(k) for k in ("allow", "block")]
    grams = _grams(urls.select("host", "path", *learn), "allow", "block")
    grams = stored(grams.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "url-grams")
    model = stored(_model(grams), "url-model")

    numbered = urls.withColumn("row", F.monotonically_increasing_id())
    names = [c for c in numbered.columns if c != "row"]
    whole = numbered.withColumn("own", F.struct(*names))
    gains = _grams(whole, "row", "own").join(F.broadcast(model), "gram")
    scored = stored(gains.groupBy("row").agg(F.first("own").alias("own"), F.avg("gain").alias("score")).select("own.*", "score"),
                    "url-scores")
    least = _threshold(scored)
    judged = F.lit("allow") if least is None else F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored.select(*[F.col(f"key_{i}").alias(c) for i, c in enumerate(keep)], "host", "path", "rule",
                         F.coalesce("ruled", judged).alias("verdict"), "score")
