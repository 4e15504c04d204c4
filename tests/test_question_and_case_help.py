"""Figures for what questions name, resolved cases like pending ones, and complaints
put together from all their rows."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.operators import consolidate, precedents, question_figures
from faultline.plans import case_jobs, conformed_jobs
from faultline.sources import files
from faultline.sources.tables import case_records, read_table
from tests.oracle import assert_same, duck

SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
FIELDS = ("brand", "series", "problem_category", "problem_type")


def norm(text):
    return unicodedata.normalize("NFKC", text or "").strip(SPACE).lower()


def plain_figures(questions, complaints):
    values = {c: {r[c] for r in complaints if r[c] is not None and len(norm(r[c])) >= 2} for c in FIELDS}
    most = lambda rows, c: sorted(Counter(r[c] for r in rows).items(), key=lambda v: (-v[1], v[0] is None, v[0] or ""))[:5]
    for question in questions:
        named = {}
        for c in FIELDS:
            found = {v for v in values[c] if norm(v) in norm(question["query"])}
            named[c] = sorted(v for v in found if not any(norm(v) != norm(w) and norm(v) in norm(w) for w in found))
        brands, series, categories, types = named.values()
        rows = [r for r in complaints if (not brands or r["brand"] in brands) and (not series or r["series"] in series)
                and (not categories and not types or r["problem_category"] in categories or r["problem_type"] in types)]
        yield (question["question_id"], brands, series, categories, types, len(rows),
               *(most(rows, c) for c in ("brand", "problem_category", "problem_type")))


def as_plain(row):
    return tuple([tuple(v) if hasattr(v, "asDict") else v for v in value] if isinstance(value, list) else value for value in row)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_question_statistics(spark, request, which):
    data_dir = request.getfixturevalue(which)
    complaints = conformed_jobs.standardised_complaints(spark, data_dir).collect()
    want = list(plain_figures(read_table(spark, data_dir, "questions").collect(), complaints))
    got = [as_plain(r) for r in conformed_jobs.question_statistics(spark, data_dir).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0]) and any(r[1] for r in got)


def test_named_values_of_several_columns(spark):
    rows = [("Audi", "A4", "Engine", "noise"), ("Audi", "A4L", "Engine", None), ("Audi", None, "Brakes", "noise"), ("Au", "A4", "Brakes", "leak"), (None, "x", "Engine", "noise")]
    asked = [(1, "ＡＵＤＩ a4l"), (2, "engine noise"), (3, None), (4, "audi engine, brakes or noise"), (5, "au a4 leak"), (6, "audi leak"), (7, "x")]
    complaints = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FIELDS))
    questions = spark.createDataFrame(asked, "question_id long, query string")
    got = [as_plain(r) for r in question_figures.question_figures(questions, complaints).orderBy("question_id").collect()]
    assert got == list(plain_figures(questions.orderBy("question_id").collect(), complaints.collect()))
    assert [r[5] for r in got] == [1, 4, 5, 3, 1, 0, 5]
    none = question_figures.question_figures(questions, complaints.limit(0)).collect()
    assert len(none) == 7 and {r["total_complaints"] for r in none} == {0}


def triples(text):
    text = "".join(c for c in unicodedata.normalize("NFKC", text or "").lower() if c not in SPACE)
    return {text[i:i + 3] for i in range(len(text) - 2)}


def plain_precedents(cases):
    solved = defaultdict(list)
    key = lambda row: (norm(row["problem_category"]), norm(row["problem_type"]))
    for row in cases:
        if row["status"] == "已处理" and (row["remark"] or "").strip(SPACE):
            solved[key(row)].append((row["id"], triples(row["description"]), row["remark"]))
    for row in cases:
        if row["status"] == "待处理" and all(key(row)):
            own = triples(row["description"])
            ranked = sorted(((len(own & t) / len(own | t) if own and t else 0.0, i, remark) for i, t, remark in solved[key(row)]), reverse=True)
            yield from ((row["id"], rank + 1, i, alike, remark) for rank, (alike, i, remark) in enumerate(ranked[:3]))


@pytest.mark.parametrize("which,block", [("sf_small", 10_000), ("sf_odd", 10_000), ("sf_odd", 2)])
def test_similar_resolved_cases(spark, request, which, block):
    cases = case_records(spark, request.getfixturevalue(which))
    got = [tuple(r) for r in precedents.resolved_precedents(cases, block=block).collect()]
    assert sorted(got) == sorted(plain_precedents(cases.collect())) and got


def test_precedents_with_equal_or_no_texts(spark):
    texts = ["abcd", "ABCD ", "ａｂｃｄ", "abce", None, "ab", "😀😀😀x", "abcd", None, "x😀😀😀"]
    rows = [(i, "C" if i % 2 else "ｃ ", "t", text, "待处理" if i > 6 else "已处理", "　" if i == 1 else "made up") for i, text in enumerate(texts)]
    cases = spark.createDataFrame(rows, "id long, problem_category string, problem_type string, description string, status string, remark string")
    for block in (1, 3, 100):
        assert sorted(map(tuple, precedents.resolved_precedents(cases, block=block).collect())) == sorted(plain_precedents(cases.collect()))
    assert precedents.resolved_precedents(cases.filter("id > 6")).count() == 0


def test_symptoms_are_counted_in_one_reading_of_the_cases(spark, capsys):
    # Made up for the test: symptoms with cases of one kind only, repeated ids and missing values.
    rows = [(1, "c", "t", "abcd", "待处理", None), (1, "c", "t", "abcd", "待处理", None), (2, "c", "t", "abce", "已处理", "made up"),
            (3, "c", "u", "abcd", "待处理", None), (4, "c", "v", "abcd", "已处理", "made up"), (5, None, "t", "abcd", None, None), (6, "c", "t", "abcd", None, "made up")]
    cases = spark.createDataFrame(rows, "id long, problem_category string, problem_type string, description string, status string, remark string")
    found = precedents.resolved_precedents(cases)
    found.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 5
    assert [tuple(r)[:3] for r in found.orderBy("rank").collect()] == [(1, 1, 2), (1, 2, 2)]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_consolidated_complaints(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(conformed_jobs.consolidated_complaints(spark, data_dir), duck(data_dir), conformed_jobs.CONSOLIDATED_COMPLAINTS_SQL)


def test_newest_values_and_shares(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    row = lambda i, brand, series, day, date="d": (i, brand, series, None, None, "c", None, date, at(day))
    rows = [row(f"x{i}", "a" if i else "b", "s", 1) for i in range(10)] + [row(f"y{i}", "a" if i else "b", "t", 1) for i in range(9)]
    rows += [row("20240230", None, "s", 1, ""), row("20240229z", "", "t", 1, None), row("２０２４０２２９", None, None, 1, None)]
    rows += [row("x1", "", "", 9), row("x2", "A", "s", 1), row(None, "q", "s", 1)]
    landed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in consolidate.RECORD_COLUMNS) + ", ingested_at timestamp")
    got = {r["complaint_id"]: r for r in consolidate.infer_missing(consolidate.newest_values(landed.union(landed))).collect()}
    assert len(got) == 22 and (got["x1"]["brand"], got["x1"]["series"], got["x2"]["brand"]) == ("a", "s", "A")
    assert (got["20240230"]["brand"], got["20240230"]["complaint_date"], got["20240230"]["inferred"]) == (None, None, [])
    assert (got["20240229z"]["brand"], got["20240229z"]["complaint_date"], got["20240229z"]["inferred"]) == (None, "2024-02-29", ["complaint_date"])
    assert got["２０２４０２２９"]["inferred"] == []
    agreed = consolidate.infer_missing(consolidate.newest_values(landed.filter("brand is null or brand <> 'A'")))
    assert agreed.filter("complaint_id = '20240230'").first()["brand"] == "a"


def test_complaints_that_lack_nothing_are_spread_over_tasks(spark):
    rows = spark.range(800).selectExpr("string(id) complaint_id", "'b' brand", "'s' series", "'m' model", "'d' description",
                                       "'c' problem_category", "'t' problem_type", "'2024-01-01' complaint_date")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = consolidate.infer_missing(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(r["count"] for r in tasks) < 400


def test_a_large_table_is_many_csv_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    files.write_raw_csv(spark.range(95).selectExpr(*(f"string(id) {c}" for c in consolidate.RECORD_COLUMNS)).coalesce(1), f"{scratch}/raw")
    back = files.read_csv_folder(spark, f"{scratch}/raw")
    assert len(back.inputFiles()) == 10 and back.distinct().count() == 95
