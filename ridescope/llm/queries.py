"""Queries of the training-data operators over whole tables of a data folder.

Each takes the session and the folder that holds ``documents``, ``embeddings``
and ``pages`` as Parquet, and returns the operator's result with digests where
the full output would be large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.additive_quality import fit_quality, score_quality
from ridescope.llm.bpe import encode_and_decode, read_automaton
from ridescope.llm.divergence import fit_references, judge_quality
from ridescope.llm.jaccard import near_duplicates
from ridescope.llm.language import fit_languages, identify_languages
from ridescope.llm.line_templates import drop_recurring_lines
from ridescope.llm.mixing import mix_sources
from ridescope.llm.ranked_search import ranked_search
from ridescope.llm.secrets import find_secrets
from ridescope.llm.top_k import top_k
from ridescope.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from ridescope.llm.whitening import whiten

URL_RULES = [
    Rule("org/", ALLOW),
    Rule("example.org/es/", BLOCK),
    Rule("example.org/en/1", BLOCK),
    Rule("com/fr/", ALLOW),
    Rule("com/de/", BLOCK),
]


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with lines dropped whose template occurs in an earlier document."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _finite(vector: str) -> Column:
    """Whether a vector has neither nulls nor components that are no finite number."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = _finite("embedding")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)


def quality_by_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_quality(docs.select("doc_id", "text", "lang"), fit_references(docs)).drop("text", "lang")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, read_automaton(tokenizer_file()))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in shuffled order."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secret spans of each document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents teaches nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


# Probability from which a text is taken for a good one.
GOOD_TEXT = 0.7


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the documents teaches nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_quality(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    found = score_quality(docs, model).withColumn("held_out", held_out)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_TEXT).cast("int").alias("predicted"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return ranked_search(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding along the eight main components, whitened.

    Components are counted in steps of 1/1024, so that sums over them are exact.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    return whiten(rows.select("vec_id", steps.alias("vector")))
