"""Quality rules by how far a text's histograms lie from those of its language.

Two histograms are compared with language references by Jensen-Shannon
distance: classes of characters, and the common words of the language. The
references are counted over all texts of the language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "other")
CLASS_ITEMS = [f"class {name}".encode() for name in CLASSES]
_WORDS_KEPT = 200_000


def _class_of_bytes() -> np.ndarray:
    """The class of each byte; the later bytes of a character have none."""
    kinds = np.full(256, CLASSES.index("mark"))
    kinds[ord("a") : ord("z") + 1] = CLASSES.index("lower")
    kinds[ord("A") : ord("Z") + 1] = CLASSES.index("upper")
    kinds[ord("0") : ord("9") + 1] = CLASSES.index("digit")
    kinds[list(SPACES)] = CLASSES.index("space")
    kinds[list(SYMBOLS)] = CLASSES.index("symbol")
    kinds[128:192] = len(CLASSES)
    kinds[192:] = CLASSES.index("other")
    return kinds


_CLASS = _class_of_bytes()


def class_counts(raw: bytes) -> np.ndarray:
    """How many characters of each class a UTF-8 text has."""
    found = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return np.bincount(_CLASS, found, len(CLASSES) + 1)[:-1]


def js_distance(counts: np.ndarray, shares: np.ndarray) -> float:
    """Jensen-Shannon distance, from 0 to 1, of a histogram to reference shares."""
    p = counts / counts.sum()
    middle = (p + shares) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nansum(p * np.log2(p / middle)) + np.nansum(shares * np.log2(shares / middle))
    return float(np.sqrt(min(1.0, max(0.0, gain / 2))))


@dataclass
class Reference:
    """Shares of a language's character classes and common words.

    The last of ``word_shares`` is that of all other words.
    """

    class_shares: np.ndarray
    words: dict[bytes, int]
    word_shares: np.ndarray

    def distances(self, classes: np.ndarray, words: list[bytes]) -> tuple[float, float]:
        found = np.zeros(len(self.word_shares))
        for word, n in Counter(filter(self.words.__contains__, words)).items():
            found[self.words[word]] = n
        found[-1] = len(words) - found.sum()
        return js_distance(classes, self.class_shares), js_distance(found, self.word_shares)


def fit_references(docs: DataFrame, text: str = "text", lang: str = "lang", common: int = 100) -> dict[str, Reference]:
    """Count character classes and common words over all texts of each language.

    Tasks count words in tables of bounded size and pass them on when full, and
    Spark adds them up, so every word counts however the texts are dealt. The
    driver receives ``common`` words for each language. Rows with a null text
    or language are not counted.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = defaultdict(lambda: np.zeros(len(CLASSES)))
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = value.as_py().encode()
                classes[name] += class_counts(raw)
                words[name].update(raw.split())
                if len(words[name]) > _WORDS_KEPT:
                    yield listed(name, words.pop(name), b"word ")
                    yield listed(name, dict(zip(CLASS_ITEMS, classes.pop(name).astype(int).tolist())))
        for name in list(classes):
            yield listed(name, words.pop(name), b"word ")
            yield listed(name, dict(zip(CLASS_ITEMS, classes.pop(name).astype(int).tolist())))

    def listed(name: str, counts: dict[bytes, int], kind: bytes = b"") -> pa.RecordBatch:
        items = [kind + item for item in counts]
        columns = [pa.array([name] * len(items), pa.string()), pa.array(items, pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "item", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), text)
    sums = rows.mapInArrow(counted, "lang string, item binary, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).checkpoint()
    is_word = F.substring("item", 1, 5) == F.lit(b"word ")
    place = F.row_number().over(Window.partitionBy("lang", is_word).orderBy(F.desc("n"), "item"))
    top = sums.withColumn("place", place).where(f"place <= {max(common, len(CLASSES))}")
    totals = sums.where(is_word).groupBy("lang").agg(F.lit(b"all words").alias("item"), F.sum("n").alias("n"), F.lit(0).alias("place"))
    top = top.unionByName(totals).orderBy("lang", "place")
    found: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in top.toArrow().to_pylist():
        found[row["lang"]][row["item"]] = row["n"]
    return {name: _reference(items) for name, items in found.items() if b"all words" in items}


def _reference(items: dict[bytes, int]) -> Reference:
    classes = np.array([items[k] for k in CLASS_ITEMS], float)
    words = {item[5:]: n for item, n in items.items() if item.startswith(b"word ")}
    shares = np.array([*words.values(), items[b"all words"] - sum(words.values())], float)
    return Reference(classes / classes.sum(), {w: k for k, w in enumerate(words)}, shares / shares.sum())


@dataclass(frozen=True)
class Limits:
    """When a text fails: too few words, too much repetition, or too far away.

    Distances of short texts vary by chance, so the word limit is raised by
    ``chance / sqrt(words)``, and texts under ``least_words`` are not compared.
    """

    least_words: int = 50
    repeated_percent: int = 50
    classes: float = 0.3
    words: float = 0.3
    chance: float = 2.0


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has more than once."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(words) - 2 + k] |= again
    return int(covered.sum())


FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "class_distance": "double",
    "word_distance": "double",
}


def judge(text: str | None, lang: str | None, references: dict[str, Reference], limits: Limits) -> tuple:
    """The values of ``FIELDS`` for one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    repeated = repeated_words(words)
    failed = len(words) < limits.least_words or 100 * repeated > limits.repeated_percent * len(words)
    kept, distances = not failed, (None, None)
    if len(words) >= limits.least_words and references:
        classes = class_counts(raw)
        own = [references[lang]] if lang in references else references.values()
        distances = min((r.distances(classes, words) for r in own), key=sum)
        allowed = limits.words + limits.chance / len(words) ** 0.5
        kept = not failed and distances[0] <= limits.classes and distances[1] <= allowed
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES.decode())),
        sum(map(raw.count, (bytes([s]) for s in SYMBOLS))),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        kept,
        *distances,
    )


def judge_quality(
    docs: DataFrame, references: dict[str, Reference], limits: Limits = Limits(), text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Add the measures of each whole text and the verdict ``kept``.

    Words are runs of characters other than ASCII white space. A null text has
    no words and fails. A text whose language is null or has no reference is
    compared with the nearest reference. Without references only the base rules
    apply. Columns of ``docs`` named like ``FIELDS`` are replaced; rows that
    repeat stay.
    """
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}

    @F.arrow_udf("struct<" + ", ".join(f"{k} {v}" for k, v in FIELDS.items()) + ">")
    def judged(texts: pa.Array, languages: pa.Array) -> pa.Array:
        rows = [judge(t.as_py(), name, references, limits) for t, name in zip(texts, languages.to_pylist())]
        columns = [pa.array([r[k] for r in rows], kinds[v]) for k, v in enumerate(FIELDS.values())]
        return pa.StructArray.from_arrays(columns, list(FIELDS))

    found = docs.withColumn("__found", judged(F.col(text), F.col(lang)))
    return found.withColumns({name: F.col(f"__found.{name}") for name in FIELDS}).drop("__found")
