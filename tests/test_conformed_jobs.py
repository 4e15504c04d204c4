"""Conformed and corrected complaints, and what is built on them."""

import datetime as dt
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from faultline.operators import conform, defects, evidence, history, linkage, maintenance, mileage
from faultline.operators.quality import brand_norm
from faultline.plans import case_jobs, conformed_jobs
from faultline.plans.common import data_tag, stored_cleaned
from faultline.schemas import CASE_SCHEMA, EDITABLE_COLUMNS, RAW_SCHEMA
from faultline.session import job_dir
from faultline.sources.tables import case_records, read_table
from faultline.sources.versions import current
from tests.oracle import assert_same, duck, rows_of_duck

SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def norm(text):
    return unicodedata.normalize("NFKC", text).strip(SPACE).lower()


def plain_spellings(rows, column):
    counts = defaultdict(Counter)
    for row in rows:
        if row[column] is not None and norm(row[column]):
            counts[norm(row[column])][row[column].strip(SPACE)] += 1
    return {key: min(found, key=lambda s: (-found[s], s)) for key, found in counts.items()}


def plain_day(text):
    found = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})-|/([0-9]{1,2})/)([0-9]{1,2})(?: ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?", text or "")
    try:
        return found and dt.date(int(found[1]), int(found[2] or found[3]), int(found[4]))
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_standardised_complaints(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = stored_cleaned(spark, data_dir).collect()
    names = {c: plain_spellings(clean, c) for c in conform.CONFORMED}
    as_named = lambda row, c: names[c].get(norm(row[c])) if row[c] is not None else None
    want = []
    for row in clean:
        year = re.search("([0-9]{4})款", row["model"] or "")
        want.append((row["complaint_id"], as_named(row, "brand"), as_named(row, "series"), row["model"], int(year[1]) if year else None,
                     row["description"], as_named(row, "problem_category"), as_named(row, "problem_type"), plain_day(row["complaint_date"])))
    got = conformed_jobs.standardised_complaints(spark, data_dir)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_ties_and_blank_values(spark):
    rows = [("1", " Audi", None, "12023款", "d", "c", "　", "2024/1/5 23:59:59"), ("2", "AUDI", "", "202款", "d", "Ｃ", "t", "2024/1-5"),
            ("3", "b", " x", None, "d", "C ", "T", "2024-02-30"), ("4", "b ", "x", "2021款 2022款", "d", "C", "t", "2024-01-05 24:00:00")]
    got = {r["complaint_id"]: r for r in conform.standardise(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert [got[i]["brand"] for i in "1234"] == ["AUDI", "AUDI", "b", "b"]
    assert [got[i]["series"] for i in "1234"] == [None, None, "x", "x"]
    assert {got[i]["problem_category"] for i in "1234"} == {"C"} and [got[i]["problem_type"] for i in "1234"] == [None, "t", "t", "t"]
    assert [got[i]["model_year"] for i in "1234"] == [2023, None, None, 2021]
    assert [got[i]["complaint_day"] for i in "1234"] == [dt.date(2024, 1, 5), None, None, None]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_model_year_defects(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    conformed_jobs.standardised_complaints(spark, data_dir).write.parquet(f"{scratch}/standard")
    con = duck(data_dir)
    con.execute(f"CREATE VIEW standardised_complaints AS SELECT * FROM read_parquet('{scratch}/standard/*.parquet')")
    assert_same(conformed_jobs.model_year_defects(spark, data_dir), con, conformed_jobs.MODEL_YEAR_DEFECTS_SQL)


def test_a_symptom_of_one_year_alone(spark):
    rows = [("b", "s", 2020, "c", "t", dt.date(2021, 1, i + 1)) for i in range(3)] + [("b", "s", 2021, "c", "u", None)] + [("b", "z", 2020, "c", "t", None)] * 5
    got = defects.model_year_defects(spark.createDataFrame(rows, "brand string, series string, model_year int, problem_category string, problem_type string, complaint_day date"))
    assert [tuple(r) for r in got.collect()] == [("b", "s", 2020, "c", "t", 3, 3, 0, 1, None, dt.date(2021, 1, 1), dt.date(2021, 1, 3))]


def plain_terms(*texts):
    found = set()
    for text in texts:
        text = unicodedata.normalize("NFKC", text or "").lower()
        found |= {a + b for a, b in zip(text, text[1:]) if unicodedata.category(a)[0] == unicodedata.category(b)[0] == "L"}
    return found


@pytest.mark.parametrize("which,block", [("sf_small", 20_000), ("sf_odd", 20_000), ("sf_odd", 7)])
def test_question_brand_evidence(spark, request, which, block):
    data_dir = request.getfixturevalue(which)
    table = conformed_jobs.standardised_complaints(spark, data_dir)
    by_brand = defaultdict(list)
    for row in table.collect():
        if row["complaint_id"] is not None and row["brand"] is not None and len(row["brand"]) >= 2:
            by_brand[row["brand"]].append((row["complaint_id"], plain_terms(row["problem_category"], row["problem_type"], row["description"]), row["description"]))
    questions = read_table(spark, data_dir, "questions")
    want = set()
    for question in questions.collect():
        asked = plain_terms(question["query"])
        for brand, filed in by_brand.items():
            if question["query"] is not None and brand.lower() in question["query"].lower():
                best = sorted(((len(asked & terms), doc, text) for doc, terms, text in filed), key=lambda m: m[:2], reverse=True)[:5]
                want |= {(question["question_id"], brand, i + 1, doc, score, text) for i, (score, doc, text) in enumerate(best)}
    got = [tuple(r) for r in evidence.question_evidence(questions, table, block=block).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_terms_take_the_room_of_one_text(spark):
    rows = spark.createDataFrame([("𠮷野家", "野家 Ab"), (None, "-")], "a string, b string")
    assert [r[0] for r in rows.select(evidence.terms("a", "b")).collect()] == ["𠮷野野家ab", ""]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_corrected_complaints(spark, request, which):
    data_dir = request.getfixturevalue(which)
    corrected = conformed_jobs.corrected_complaints(spark, data_dir)
    assert_same(corrected, duck(data_dir), conformed_jobs.CORRECTED_COMPLAINTS_SQL)
    again = history.correct_complaints(corrected.drop("case_id"), case_records(spark, data_dir))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, corrected.collect()))
    days = spark.read.csv(current(spark, job_dir(spark, f"corrected/{data_tag(data_dir)}") + "/rollups") + "/daily_trend", multiLine=True)
    assert sum(int(r[1]) for r in days.collect()) == corrected.count()
    conformed_jobs.corrected_complaints(spark, data_dir)
    assert corrected.count() > 0


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_case_version_history(spark, request, which):
    data_dir = request.getfixturevalue(which)
    versions = case_jobs.case_version_history(spark, data_dir)
    assert_same(versions, duck(data_dir), case_jobs.CASE_VERSION_HISTORY_SQL)
    edited = maintenance.update_cases(case_records(spark, data_dir), read_table(spark, data_dir, "case_updates"), "2025-01-01")
    last = {r["id"]: r for r in versions.filter("valid_to is null").collect()}
    gone = {r["id"] for r in read_table(spark, data_dir, "case_deletes").collect()}
    for row in edited.collect():
        if row["id"] not in gone:
            assert [row[c] for c in EDITABLE_COLUMNS] == [last[row["id"]][c] for c in EDITABLE_COLUMNS]


def test_versions_at_equal_times_and_after_deletion(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    case = (1, None, "b", "s", "m", "d", "c", "t", dt.date(2024, 1, 1), "待处理", "", None, at(1), at(1))
    edit = lambda seq, day, brand, id=1: (id, seq, at(day), brand, "s", "m", "d", "c", "t", "2024-1-1", None, None)
    updates = spark.createDataFrame([edit(5, 9, "z"), edit(1, 2, "b"), edit(3, 4, "x"), edit(2, 4, "y"), edit(4, 5, "x"), edit(6, 2, "q", id=7)],
                                    "id long, seq long, submitted_at timestamp, " + ", ".join(f"{c} string" for c in EDITABLE_COLUMNS))
    deletes = spark.createDataFrame([(1, at(8)), (1, at(6)), (3, at(1))], "id long, requested_at timestamp")
    got = history.case_versions(spark.createDataFrame([case], CASE_SCHEMA), updates, deletes).orderBy("version").collect()
    assert [(r["version"], r["seq"], r["brand"], r["valid_from"], r["valid_to"]) for r in got] == [
        (1, None, "b", at(1), at(4)), (2, 2, "y", at(4), at(4)), (3, 3, "x", at(4), at(6))]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_manual_case_matches(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cases, numbered, filed = case_records(spark, data_dir).collect(), {}, defaultdict(list)
    key = lambda row: tuple(norm(row[c] or "") for c in linkage.SAME)
    for row in stored_cleaned(spark, data_dir).collect():
        day = plain_day(row["complaint_date"]) if re.fullmatch("[0-9-]+", row["complaint_date"]) else None
        if row["complaint_id"] is not None and day:
            filed[key(row)].append((row["complaint_id"], day))
    for row in cases:
        if row["complaint_no"] is not None:
            numbered[row["complaint_no"]] = min(row["id"], numbered.get(row["complaint_no"], row["id"]))
    want = {(row["id"], doc, abs((row["complaint_date"] - day).days), numbered.get(doc)) for row in cases
            if row["complaint_no"] is None and row["complaint_date"] and all(key(row))
            for doc, day in filed[key(row)] if abs((row["complaint_date"] - day).days) <= 3}
    got = [tuple(r) for r in case_jobs.manual_case_matches(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_every_distance_in_days(spark):
    """A case on each of many days against one complaint: three days match, four do not."""
    start = dt.date(2023, 12, 1)
    cases = [(i, None, "B ", "ｓ", "m", "d", "c", "t", start + dt.timedelta(i), None, None, None, None, None) for i in range(60)]
    filed = [(f"x{i}", "b", "S", "m", "d", "c", "t", str(start + dt.timedelta(i))) for i in range(60)]
    got = linkage.match_cases(spark.createDataFrame(cases, CASE_SCHEMA), spark.createDataFrame(filed, RAW_SCHEMA)).collect()
    assert sorted((r["id"], int(r["complaint_id"][1:]), r["days_apart"]) for r in got) == [
        (i, j, abs(i - j)) for i in range(60) for j in range(60) if abs(i - j) <= 3]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_search_page(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(case_jobs.pending_noise_cases(spark, data_dir), con, case_jobs.PENDING_NOISE_CASES_SQL)
    total = con.sql("SELECT count(*) FROM case_records").fetchall()[0][0]
    pages = [case_jobs.search_page(spark, data_dir, page=p, size=total // 3 + 1).collect() for p in range(1, 5)]
    assert sorted(r["id"] for page in pages for r in page) == [r[0][1] for r in rows_of_duck(con, "SELECT id FROM case_records")]
    assert {(r["total"], r["total_pages"]) for page in pages for r in page} == {(total, 3)} and not pages[3]
    for bad in ({"page": 0}, {"size": 0}):
        with pytest.raises(ValueError, match="at least 1"):
            case_jobs.search_page(spark, data_dir, **bad)


def test_normal_forms_agree(spark):
    texts = [" Ａudi　", "BMW", "\x85x\xa0", "É", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(brand_norm("t")).collect()
    assert [r[0] for r in got] == [norm(t) for t in texts]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_complaint_tracking(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(case_jobs.complaint_tracking(spark, data_dir), duck(data_dir), case_jobs.COMPLAINT_TRACKING_SQL)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_failure_mileage(spark, request, which):
    data_dir, groups = request.getfixturevalue(which), defaultdict(list)
    for row in conformed_jobs.standardised_complaints(spark, data_dir).collect():
        key = (row["brand"], row["problem_category"], row["problem_type"])
        found = re.search(r"行驶([0-9]+(?:\.[0-9]+)?)(万?)公里", unicodedata.normalize("NFKC", row["description"] or ""))
        if None not in key:
            groups[key].append(float(found[1] + "e4" * bool(found[2])) if found else None)
    want = set()
    for key, stated in groups.items():
        km = [k for k in stated if k is not None]
        if km:
            want.add((*key, len(stated), len(km), min(km), statistics.median(km), max(km)))
    assert {tuple(r) for r in conformed_jobs.failure_mileage(spark, data_dir).collect()} == want


def test_stated_mileages(spark):
    texts = ["行驶1.2万公里后异响，行驶５公里", "行驶３００公里", "行驶 5公里", "行驶1.公里", "跑了5公里", None, "行驶2.3万公里"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(mileage.kilometres("t")).collect()
    assert [r[0] for r in got] == [12000.0, 300.0, None, None, None, None, 23000.0]
