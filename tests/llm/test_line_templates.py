from ridescope.llm.line_templates import drop_recurring_lines
from tests.llm.conftest import DOCS


def texts(df):
    return {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in df.collect()}


def test_templates_drop_in_later_documents_only(spark):
    long = "user {} opened the report on page 7 and left a note for the next reader of it"
    rows = [
        (1, "Printed on 2024-01-05 at 10:30\nFirst text here and on\n" + long.format("ann"), "en", "a"),
        (2, "Second text here and on\nPrinted on 2023-11-30 at 07:15", "en", "a"),
        (3, "user ann opened the report on page 9 and left a note for the last reader of it\nyes", "en", "a"),
        (4, "ok\nUser ann closed the report on page 9 and left a note for the last reader of it", "en", "a"),
    ]
    got = texts(drop_recurring_lines(spark.createDataFrame(rows, DOCS)))
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("Second text here and on", 1)
    assert got[3] == ("yes", 1)  # one stretch of the line differs
    assert got[4] == (rows[3][1], 0)  # a leading token differs


def test_short_lines_match_only_their_equals(spark):
    rows = [
        (1, "Share this\nmenu\n\nPage 1\nfirst", "en", "a"),
        (2, "menu\nShare it\n\n Share  this \nPage 2\nsecond", "en", "a"),
    ]
    got = texts(drop_recurring_lines(spark.createDataFrame(rows, DOCS)))
    assert got == {1: (rows[0][1], 0), 2: ("Share it\n\nPage 2\nsecond", 2)}


def test_rows_of_data_match_only_their_equals(spark):
    long = "a1 b2 c3 {} on 4 of 5 at 6 by 7 in 8 to 9"
    rows = [
        (1, "1 2 3\n12.5 kg 7\nAnn 31 12 9 4\n" + long.format("x") + "\n0 0 0", "en", "a"),
        (2, "4 5 6\n13.5 kg 8\nBob 30 11 8 5\n" + long.format("y") + "\n0 0 0", "en", "a"),
        (3, "7 8 9\n14.5 kg 9\nAnn 29 10 7 6\n" + long.format("x").replace("9", "8"), "en", "a"),
    ]
    got = texts(drop_recurring_lines(spark.createDataFrame(rows, DOCS)))
    assert got[1] == (rows[0][1], 0)
    assert got[2] == (rows[1][1].removesuffix("\n0 0 0"), 1)
    assert got[3] == (rows[2][1], 0)


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'mine' as n_dropped_lines", "1 as line", "2 as template")
    got = drop_recurring_lines(docs)
    assert got.count() == docs.count()
    assert set(got.columns) == set(docs.columns)
    by_id = texts(got)
    assert by_id[1] == (None, 0) and by_id[2] == ("", 0) and by_id[3] == (" \n\t\n ", 0)
    assert by_id[6][1] == 0 and by_id[7] == ("", 1) and by_id[None] == ("no id", 0)
    assert len(by_id[5][0]) == 300_000
    assert drop_recurring_lines(no_docs).count() == 0


def test_main_path_runs_no_python(odd_docs):
    plan = drop_recurring_lines(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
