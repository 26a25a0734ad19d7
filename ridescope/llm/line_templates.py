"""Line dedup by log templates: lines that differ only in variable fields are one.

Every line is parsed down a tree of fixed depth: its number of tokens, its
leading tokens, then its template. Tokens are generalised from their first
digit on, so dates, ids and counts don't matter. In a longer line, one stretch
behind the leading tokens may vary as a whole. Most of a template must be
constant words; lines with fewer, such as rows of numbers or lines of one or two
words, match only their equals. Templates that recur in another document are boilerplate:
their lines stay in the first document only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Depth of leading tokens, which vary in their digits only, and the number of
# stretches behind them of which one may vary as a whole.
LEADING = 3
STRETCHES = 3
# Templates with fewer constant words carry too little to stand for different lines.
# Lines with fewer than LONG tokens must agree in every token but for its digits.
SHORTEST = 3
LONG = 12


def template_keys(line: Column) -> Column:
    """Hashes of all templates that ``line`` fits, as an array; none for blank lines.

    A line without enough constant words has one hash, of all its tokens.
    """
    tokens = F.split(F.regexp_replace(F.trim(line), r"[0-9]\S*", "<*>"), r"\s+")
    exact = F.xxhash64(F.lit("exact"), F.split(F.trim(line), r"\s+"))

    def keys(tokens: Column) -> Column:
        size = F.size(tokens)
        step = F.ceil((size - LEADING) / STRETCHES).cast("int")
        head = F.xxhash64(size, F.slice(tokens, 1, LEADING))
        parts = [F.xxhash64(F.slice(tokens, LEADING + 1 + k * step, step)) for k in range(STRETCHES)]
        whole = F.xxhash64(head, *parts)
        varied = [F.xxhash64(head, F.lit(k), *(p for j, p in enumerate(parts) if j != k)) for k in range(STRETCHES)]
        constant = F.size(F.filter(tokens, lambda token: ~token.endswith("<*>")))
        enough = F.greatest(F.lit(SHORTEST), F.floor(size / 2) + 1)
        return (
            F.when((size == 1) & (tokens[0] == ""), F.array().cast("array<long>"))
            .when(constant < enough, F.array(exact))
            .when((size < LONG) | (constant - step < enough), F.array(whole))
            .otherwise(F.array(whole, *varied))
        )

    # The tokens are bound once, so that no key splits the line again.
    return F.element_at(F.transform(F.array(tokens), keys), 1)


def drop_recurring_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", dropped: str = "n_dropped_lines"
) -> DataFrame:
    """Drop each line whose template occurs in a document with a smaller id.

    Adds ``dropped``, the number of lines taken out; a column of that name is
    replaced and all others stay. Lines end at ``\\n``. Blank lines, and repeats
    within one document, stay. A null or empty text,
    and a row without an id, stays as it is. Rows that repeat an id are treated
    alike. A document can end up with an empty text.
    """
    lines = docs.where(f"`{doc_id}` is not null").select(
        F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "words")
    )
    keyed = lines.select("doc", "line", F.explode(template_keys(F.col("words"))).alias("template"))
    recurring = (
        keyed.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    )
    repeats = keyed.join(recurring.select("template", "first"), "template").where("doc > first")
    gone = repeats.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__gone"))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    # The lines are bound once; picking them by position keeps long texts linear.
    rest = F.element_at(
        F.transform(F.array(lines), lambda all_: F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "\n")), 1
    )
    joined = docs.join(gone, F.col(doc_id) == F.col("__doc"), "left")
    return (
        joined.withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(rest))
        .withColumn(dropped, F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")))
        .drop("__doc", "__gone")
    )
