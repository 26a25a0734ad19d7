"""URL filter: host and path rules first, a character language model for the rest.

URLs that a rule decides teach two Markov models, one of accepted and one of
rejected URLs. Each mixes contexts of up to five characters, longer ones
counting more the better they are known. Contexts are counted exactly and stay
in Spark, however many there are. Other URLs are judged by the difference of the
two log-likelihoods per character, against a bound that is calibrated on decided
URLs which the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LONGEST = 5
# Seen so often, a context weighs as much as all shorter ones together.
TRUST = 4.0
# One in so many decided URLs is kept from the models to calibrate the bound.
HELD_OUT = 4
# Log-likelihoods are summed as whole numbers of this size, the same in any order.
UNIT = 2.0**-32


@dataclass(frozen=True)
class Rule:
    """Decides URLs of a host, its subdomains included, whose path starts alike."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def spelling(url: Column, host: Column) -> Column:
    """What the models read: the whole URL, scheme, query and fragment included,
    with its ``host`` as given; null counts as empty."""
    scheme = F.regexp_extract(url, r"(?s)^.*?://", 0)
    rest = F.substring(url, F.length(scheme) + F.length(host) + 1, F.length(url))
    return F.coalesce(F.concat(scheme, host, rest), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits, else nulls."""
    pattern = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = rule.fits(host, path)
        pattern = F.when(fits, F.lit(rule.pattern)).otherwise(pattern)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return pattern, verdict


def runs(url: Column) -> Column:
    """Each byte of a URL and its end, behind the five bytes before it, as one number."""
    framed = F.concat(F.lit("\n" * LONGEST), F.decode(F.encode(url, "UTF-8"), "ISO-8859-1"), F.lit("\n"))
    codes = F.transform(F.split(framed, ""), lambda c: F.ascii(c).cast("long"))

    def packed(codes: Column) -> Column:
        places = F.sequence(F.lit(LONGEST), F.size(codes) - 1)
        return F.transform(places, lambda i: sum(F.get(codes, i - k) * F.lit(256**k) for k in range(LONGEST + 1)))

    # The codes are bound once, so that no place splits the URL again.
    return F.element_at(F.transform(F.array(codes), packed), 1)


def contexts(run: Column) -> Column:
    """Keys of a run's contexts, shortest first, each without and with the last byte."""
    keys = []
    for order in range(LONGEST + 1):
        before = F.shiftright(run, 8).bitwiseAND(F.lit(256**order - 1))
        after = run.bitwiseAND(F.lit(256 ** (order + 1) - 1))
        keys += [before + F.lit(2 * order << 48), after + F.lit(2 * order + 1 << 48)]
    return F.array(*keys)


def count_contexts(decided: DataFrame) -> DataFrame:
    """How often each context occurs in accepted and in rejected URLs: ``key``, ``allow``, ``block``."""
    sums = [F.sum(v).alias(v) for v in (ALLOW, BLOCK)]
    marks = [(F.col("verdict") == v).cast("long").alias(v) for v in (ALLOW, BLOCK)]
    seen = decided.select(F.explode(runs(F.col("url"))).alias("run"), *marks).groupBy("run").agg(*sums)
    return seen.select(F.explode(contexts(F.col("run"))).alias("key"), ALLOW, BLOCK).groupBy("key").agg(*sums)


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Log-likelihood of each ``url`` as an accepted over that as a rejected one, per byte.

    Returns ``id``, the URL's hash, and ``score``. Every different run is looked
    up and scored once.
    """
    spread = urls.distinct().select(F.xxhash64("url").alias("id"), F.explode(runs(F.col("url"))).alias("run"))
    asked = spread.select("run").distinct().select("run", F.posexplode(contexts(F.col("run"))).alias("slot", "key"))
    slots = range(2 * LONGEST + 2)
    found = asked.join(counts, "key", "left").groupBy("run").agg(
        *(F.coalesce(F.max(F.when(F.col("slot") == k, F.col(v))), F.lit(0)).alias(f"{v}{k}") for v in (ALLOW, BLOCK) for k in slots)
    )
    logs = []
    for verdict in (ALLOW, BLOCK):
        chance = F.lit(1 / 256)
        for k in slots[::2]:
            chance = (F.col(f"{verdict}{k + 1}") + TRUST * chance) / (F.col(f"{verdict}{k}") + TRUST)
        logs.append(F.log(F.least(chance, F.lit(1.0))))
    scored = found.select("run", F.round((logs[0] - logs[1]) / UNIT).cast("long").alias("units"))
    return spread.join(scored, "run").groupBy("id").agg((F.sum("units") / F.count("*") * UNIT).alias("score"))


def _bound(counts: dict[tuple[str, int], int]) -> float:
    """The score with the least balanced error; the middle one of equals."""
    totals = {v: sum(n for (u, _), n in counts.items() if u == v) for v in (ALLOW, BLOCK)}
    if not all(totals.values()):
        return 0.0
    scores = sorted({s for _, s in counts})

    def error(bound: float) -> float:
        lost = sum(n for (v, s), n in counts.items() if v == ALLOW and s < bound)
        passed = sum(n for (v, s), n in counts.items() if v == BLOCK and s >= bound)
        return lost / totals[ALLOW] + passed / totals[BLOCK]

    bounds = [scores[0] - 0.5, *((a + b) / 2 for a, b in zip(scores, scores[1:])), scores[-1] + 0.5]
    errors = [error(b) for b in bounds]
    best = [b for b, e in zip(bounds, errors) if e <= min(errors) + 1e-12]
    return best[len(best) // 2]


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` to every row.

    The longest rule that fits decides; ``rule`` and its verdict are then set
    and the score is null. All other URLs, null and malformed ones included,
    are judged whole by the models; without decided URLs of both verdicts they score
    zero and are accepted. Columns with these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    pattern, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    judged = judged.withColumns({"rule": pattern, "verdict": verdict})
    spelled = spelling(F.col(url), F.col("host"))
    told = judged.select(spelled.alias("url"), "verdict", F.xxhash64(spelled).alias("id"))
    decided = F.col("verdict").isNotNull()
    held_out = decided & (F.pmod("id", F.lit(HELD_OUT)) == 0)
    counts = count_contexts(told.where(decided & ~held_out)).checkpoint()
    # The empty context has key 0 and occurs in every URL.
    if counts.where(f"key = 0 and {ALLOW} > 0 and {BLOCK} > 0").isEmpty():
        scored, bound = judged.withColumn("url_score", F.lit(0.0)), 0.0
    else:
        scores = score_urls(told.where(~decided | held_out).select("url"), counts).checkpoint()
        held = told.where(held_out).join(scores, "id").groupBy("verdict", F.round(F.col("score") * 50).cast("int").alias("score"))
        bound = _bound({(r["verdict"], r["score"]): r["count"] for r in held.count().collect()}) / 50
        scores = scores.select(F.col("id").alias("__id"), F.col("score").alias("url_score"))
        scored = judged.drop("url_score").join(scores, F.xxhash64(spelled) == F.col("__id"), "left").drop("__id")
    by_model = F.when(F.col("url_score") >= bound, ALLOW).otherwise(BLOCK)
    return scored.withColumns(
        {
            "url_score": F.when(F.col("verdict").isNull(), F.col("url_score")),
            "verdict": F.coalesce("verdict", by_model),
        }
    )
