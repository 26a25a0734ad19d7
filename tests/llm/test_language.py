import os

from pyspark.sql import functions as F

from ridescope.llm.language import fit_languages, identify_languages


def test_held_out_accuracy_and_mixtures(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held_out = F.pmod(F.col("doc_id"), F.lit(4)) == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    halves = docs.where("length(text) > 1500").groupBy("lang").agg(F.min("text").alias("text"))
    halves = {r["lang"]: r["text"][:1500] for r in halves.collect()}
    main, share, known = model.identify(halves["en"] + " " + halves["de"])
    assert set(known) == {"de", "en"} and main in known and 0.35 < share < 0.65


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'x' as score")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == got[5] == "en"
    untaught = identify_languages(docs, fit_languages(no_docs))
    assert untaught.where("lang_pred = 'und' and score = 0").count() == docs.count()


def test_numerals_and_marks_are_no_letters(odd_docs):
    model = fit_languages(odd_docs)
    assert {model.identify(text)[0] for text in ("x² + 1", "é", "語")} == {"en"}
    assert {model.identify(text)[0] for text in ("½ ² Ⅷ ③", "_ 12 \u0301")} == {"und"}
