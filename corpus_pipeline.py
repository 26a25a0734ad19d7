"""From raw documents to token ids, in five stages over a shared folder.

Each stage's result is written as Parquet and read again by the next, so a lost
executor costs no more than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.bpe import encode_and_decode, read_automaton
from ridescope.llm.jaccard import near_duplicates
from ridescope.llm.language import fit_languages, identify_languages
from ridescope.llm.line_templates import drop_recurring_lines
from ridescope.llm.mixing import mix_sources
from ridescope.llm.queries import tokenizer_file
from ridescope.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with text in some language that the labelled ones teach.

    Words with digits say nothing about the language and are not judged, so
    that a text full of numbers is kept for its other words.
    """
    words = docs.withColumn("__words", F.regexp_replace("text", r"\S*[0-9]\S*", " "))
    names = {"lang": "__lang", "score": "__score", "languages": "__languages"}
    found = identify_languages(words, fit_languages(docs), text="__words", **names)
    return found.where(F.size("__languages") > 0).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop recurring lines, and documents of which nothing is left."""
    left = drop_recurring_lines(docs, dropped="__dropped")
    return left.where((F.col("__dropped") == 0) | (F.trim("text") != "")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: that with the smallest id.

    Documents are told apart by id and text together. So those without an id
    take part as well, behind all others, rows that repeat a document count
    once, and different texts under one id are different documents.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed, doc_id="__key").select(F.col("doc_id").alias("__key"), "class_id")
    rows = keyed.groupBy("__key").agg(F.min("doc_id").alias("id"), F.count("*").alias("__rows"))
    order = F.struct(F.col("id").isNull(), "id", "__key", "__rows")
    first = rows.join(classes, "__key").groupBy("class_id").agg(F.min(order).alias("first"))
    kept = keyed.join(first.select("first.__key", "first.__rows").checkpoint(), "__key")
    # Only repeated rows are shuffled with their texts.
    repeated = kept.where("__rows > 1").dropDuplicates(["__key"])
    return kept.where("__rows = 1").union(repeated).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents towards the sources' target weights, in shuffled order.

    The draw rests on ids, so a document without one is drawn by its text.
    """
    keyed = docs.withColumn("__key", F.coalesce("doc_id", F.xxhash64("text")))
    return mix_sources(keyed, doc_id="__key", copy="__copy").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a mark where they don't decode to the text."""
    coded = encode_and_decode(docs, read_automaton(tokenizer_file()))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "token_ids", exact.alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near-duplicates", one_of_each_class),
    ("mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
