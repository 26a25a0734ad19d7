"""Secrets in texts: known patterns, and tokens that pass a battery of randomness tests.

A token that mixes letters and digits is read in the narrowest encoding that
fits. Three tests ask whether its symbols could be random: chi-squared
uniformity, the number of runs, and serial correlation. How many of the tokens
that look random truly are is then estimated for each encoding and length from
all tokens of the corpus, and only so many are accepted that false discoveries
stay rare. Groups with few tokens lean on all others.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_assign = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
).finditer
_access = re.compile(r"AKIA[A-Z0-9]{16,}").finditer
_hex = re.compile(r"[0-9a-f]{24,}").finditer
_token = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}").finditer

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Alphabets by encoding, narrowest first.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}

# Randomness is binned this finely when false discoveries are estimated, and
# each length band is twice as wide as the one before.
BINS = 20
FALSE_SHARE = 0.05
# Each group's counts are joined by so many evenly spread tokens for each bin, and
# by as many that are spread like all other groups' tokens.
LENT = 2


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Spans of assigned secrets, access keys and long hex strings, in listing order."""
    found = [Span("assign", *m.span()) for m in _assign(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span()) for m in _access(text)]
    found += [Span("hex", *m.span()) for m in _hex(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def encoding_of(token: str) -> str | None:
    """The narrowest encoding of a token that has both letters and digits."""
    symbols = set(token)
    if symbols.isdisjoint(_DIGITS) or symbols.isdisjoint(_LOWER + _UPPER):
        return None
    return next((name for name, alphabet in ENCODINGS.items() if symbols <= set(alphabet)), None)


def randomness(token: str, encoding: str) -> float:
    """How likely random symbols are to look at least as uneven, from 0 to 1."""
    alphabet = ENCODINGS[encoding]
    place = np.array([alphabet.index(c) for c in token], float) / len(alphabet)
    n = len(place)
    # Uniformity over eight cells of equal shares; alphabets need not divide by eight.
    edges = np.bincount((np.arange(len(alphabet)) * 8) // len(alphabet), minlength=8) / len(alphabet)
    cells = np.bincount((place * 8 + 1e-9).astype(int), minlength=8)
    chi = float(((cells - n * edges) ** 2 / (n * edges)).sum())
    normal = ((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63)
    tests = [math.erfc(normal / math.sqrt(2)) / 2]
    # Runs above and below the middle of the alphabet.
    high = place >= 0.5
    above, below = int(high.sum()), int(n - high.sum())
    if above and below:
        mean = 2 * above * below / n + 1
        spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
        runs = 1 + int((high[1:] != high[:-1]).sum())
        tests.append(math.erfc(abs(runs - mean) / spread / math.sqrt(2)))
    else:
        tests.append(2.0 ** (1 - n))
    # Correlation of each symbol with the next.
    centred = place - place.mean()
    power = float(centred @ centred)
    serial = float(centred[:-1] @ centred[1:]) / power if power else 1.0
    tests.append(math.erfc(abs(serial) * math.sqrt(n) / math.sqrt(2)))
    # Fisher's sum of three tests has a closed form.
    half = -sum(math.log(max(p, 1e-300)) for p in tests)
    return math.exp(-half) * (1 + half + half * half / 2)


def random_candidates(text: str, taken: list[Span]) -> list[tuple[int, int, str, float]]:
    """Start, end, encoding and randomness of encoded tokens outside ``taken``.

    ``taken`` is sorted by start. A token meets one of the spans that start before
    its end if the furthest end among these lies behind its start.
    """
    starts = [s.start for s in taken]
    furthest = list(accumulate((s.end for s in taken), max, initial=0))
    found = []
    for match in _token(text):
        start, end = match.span()
        token = match[0].rstrip("=")
        encoding = encoding_of(token)
        if encoding and furthest[bisect_left(starts, end)] <= start:
            found.append((start, end, encoding, randomness(token, encoding)))
    return found


def _scan(text: Column) -> Column:
    span = "array<struct<kind string, start int, end int>>"
    token = "array<struct<start int, end int, encoding string, p double>>"

    @F.arrow_udf(f"struct<base {span}, tokens {token}>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            base = base_spans(text)
            tokens = [dict(zip(("start", "end", "encoding", "p"), t)) for t in random_candidates(text, base)]
            rows.append({"base": [s._asdict() for s in base], "tokens": tokens})
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        kinds = [("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()), ("p", pa.float64())]
        return pa.array(rows, pa.struct([("base", spans), ("tokens", pa.list_(pa.struct(kinds)))]))

    return scanned(text)


def _stratum(token: Column) -> Column:
    """Encoding and length band of a token."""
    band = F.floor(F.log2((token["end"] - token["start"]).cast("double"))).cast("string")
    return F.concat_ws(" ", token["encoding"], band)


def least_randomness(counts: dict[int, float], false_share: float = FALSE_SHARE) -> float:
    """The lowest randomness to accept, given the number of tokens in each bin.

    Random tokens are spread evenly over all bins, others gather near zero. So
    twice the count above one half estimates how many are random; what exceeds
    their even share above a bound is false. Returns 1 if no bound is safe.
    """
    upper = sum(n for b, n in counts.items() if b >= BINS // 2)
    for low in range(BINS):
        accepted = sum(n for b, n in counts.items() if b >= low)
        if accepted and accepted - 2 * upper * (1 - low / BINS) <= false_share * accepted:
            return low / BINS
    return 1.0


def group_bounds(counts: dict[str, dict[int, int]]) -> dict[str, float]:
    """The lowest randomness to accept for each group of tokens.

    Few tokens can't tell how many of them are random. So each group borrows some,
    which weigh little once it has many of its own. The least random bin is never
    accepted: a random token that is alone in its group is found 19 times in 20,
    unless tokens elsewhere are often half random."""
    pooled = Counter()
    for found in counts.values():
        pooled.update(found)
    bounds = {}
    for name, found in counts.items():
        others = {b: pooled[b] - found.get(b, 0) for b in range(BINS)}
        share = min(1.0, LENT * BINS / max(1, sum(others.values())))
        joined = {b: found.get(b, 0) + LENT + share * others[b] for b in range(BINS)}
        bounds[name] = max(1 / BINS, least_randomness(joined))
    return bounds


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All secret spans of each whole text: ``doc_id`` and ``spans``.

    A span has ``kind``, ``start`` and ``end`` in code points, end exclusive, and
    spans are listed by start, then kind. Patterns match leftmost and without
    overlap; the kind ``random`` is for tokens outside them that pass the tests.
    A null or empty text has no spans; each row of ``docs`` gives one row. The
    text is read once, and only spans are kept for the second step.
    """
    scanned = docs.select(F.col(doc_id).alias("doc_id"), _scan(F.col(text)).alias("found")).checkpoint()
    tokens = scanned.select(F.explode("found.tokens").alias("token"))
    bins = F.least(F.floor(F.col("token.p") * BINS), F.lit(BINS - 1)).cast("int")
    counts: dict[str, dict[int, int]] = {}
    for row in tokens.groupBy(_stratum(F.col("token")).alias("stratum"), bins.alias("bin")).count().collect():
        counts.setdefault(row["stratum"], {})[row["bin"]] = row["count"]
    bounds = [F.lit(x) for pair in group_bounds(counts).items() for x in pair]
    bound = F.create_map(*bounds) if bounds else F.create_map().cast("map<string,double>")
    accepted = F.filter("found.tokens", lambda t: (t["p"] >= bound[_stratum(t)]) & (bound[_stratum(t)] < 1))
    random = F.transform(accepted, lambda t: F.struct(F.lit("random").alias("kind"), t["start"], t["end"]))
    spans = F.concat("found.base", random)
    place = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(place, s["kind"]), s.alias("span")))
    return scanned.select("doc_id", F.transform(F.array_sort(keyed), lambda s: s["span"]).alias("spans"))
