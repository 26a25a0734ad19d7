"""Language identification by the mixture of languages in a text.

A language is a distribution over byte trigrams, counted over all labelled
texts. A text is taken for a mixture: expectation-maximisation finds the share
of each language, beside a background that spreads evenly over all trigrams.
The reported set of languages is the one with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trigrams are counted in so many hash buckets.
BUCKETS = 1 << 16
UNKNOWN = "und"
_letter = regex.compile(r"\p{L}").search


def trigrams(text: str) -> np.ndarray:
    """The bucket of each byte trigram of the lower-case text, framed by spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Languages in order of their names, and the log-probability of each bucket.

    The last row is the background.
    """

    languages: list[str]
    logs: np.ndarray

    def shares(self, grams: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the given rows in a text, and its log-likelihood under them."""
        logs = self.logs[np.ix_(rows, grams)]
        top = logs.max(axis=0)
        likely = np.exp(logs - top)
        share = np.full(len(rows), 1 / len(rows))
        for _ in range(25):
            new = share * (likely @ (counts / (share @ likely))) / counts.sum()
            moved, share = np.abs(new - share).max(), new
            if moved < 1e-3:
                break
        return share, float(counts @ (np.log(share @ likely) + top))

    def identify(self, text: str | None) -> tuple[str, float, list[str]]:
        """The main language, its share, and the set of languages."""
        if not text or not self.languages or not _letter(text):
            return UNKNOWN, 0.0, []
        grams, counts = np.unique(trigrams(text), return_counts=True)
        background, rows = len(self.languages), np.arange(len(self.languages) + 1)
        share, fit = self.shares(grams, counts, rows)
        main = int(np.argmax(share[:-1]))
        # Neighbouring trigrams overlap, so three of them count as one draw.
        fine = 1.5 * np.log(max(2.0, counts.sum() / 3))
        held = np.array([main, background])
        if len(rows) > 2 and fit - self.shares(grams, counts, held)[1] > fine:
            held, kept = rows, share
            while len(held) > 2:
                least = int(np.argmin(kept[:-1]))
                fewer = np.delete(held, least)
                less, lower = self.shares(grams, counts, fewer)
                if fit - lower > fine:
                    break
                held, kept, fit = fewer, less, lower
        known = [] if share[-1] > 0.5 else [self.languages[r] for r in held[:-1]]
        return self.languages[main], float(min(1.0, share[main])), known


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of every text with a label.

    The driver receives at most ``BUCKETS`` counts for each language. Rows with
    a null text or label teach nothing.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name not in sums:
                    sums[name] = np.zeros(BUCKETS, np.int64)
                found = np.bincount(trigrams(value.as_py()), minlength=BUCKETS)
                sums[name] += found
        for name, counts in sums.items():
            there = np.flatnonzero(counts)
            columns = [pa.array([name] * len(there)), pa.array(there.astype(np.int32)), pa.array(counts[there])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), text)
    sums = rows.mapInArrow(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    row = {name: k for k, name in enumerate(languages)}
    at = [row[name] for name in table.column("lang").to_pylist()]
    counts[at, table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    logs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, logs)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    lang: str = "lang_pred",
    score: str = "score",
    languages: str = "languages",
) -> DataFrame:
    """Add each whole text's main language, its share from 0 to 1, and the set found.

    A null text, or one without a letter, has the language ``und``, score 0 and
    no set. The set is also empty where the background outweighs all languages.
    Columns of ``docs`` with the new names are replaced; repeated rows stay.
    """

    @F.arrow_udf("struct<lang string, score double, languages array<string>>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [model.identify(t.as_py()) for t in texts]
        columns = [[f[k] for f in found] for k in range(3)]
        kinds = [pa.string(), pa.float64(), pa.list_(pa.string())]
        return pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["lang", "score", "languages"])

    found = docs.withColumn("__found", identified(F.col(text)))
    named = {lang: F.col("__found.lang"), score: F.col("__found.score"), languages: F.col("__found.languages")}
    return found.withColumns(named).drop("__found")
