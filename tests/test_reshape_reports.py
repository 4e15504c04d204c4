"""Matrix, heatmap, chart lists, report texts, prompts and answers."""

import json

from faultline.operators import ranking, reports, reshape


def _cells(spark):
    pairs = spark.createDataFrame([("A", "x", 5), ("B", "y", 4), ("B", "x", 3), ("A", "y", 1)],
                                  "brand string, problem_category string, cnt bigint")
    return ranking.top_cells(pairs, 3)


def test_matrix_axes_follow_first_appearance(spark):
    row = reshape.cross_matrix(_cells(spark)).first()
    assert row["brands"] == ["A", "B"]
    assert row["categories"] == ["x", "y"]
    assert row["data"] == [[5, 0], [3, 4]]


def test_heatmap_keeps_positive_cells(spark):
    cells = sorted(tuple(r) for r in reshape.heatmap_cells(_cells(spark), 1).collect())
    assert cells == [(0, 0, 5)]


def test_aligned_lists_keep_null_labels(spark):
    counts = spark.createDataFrame([("S3", 3), ("S1", 2), (None, 1)], "name string, cnt bigint")
    row = reshape.aligned_lists(ranking.top_named(counts, 5), "rank", {"series": "name", "cnt": "cnt"}).first()
    assert row["series"] == ["S3", "S1", None]
    assert row["cnt"] == [3, 2, 1]


def _stats(spark, empty=False):
    profile = spark.createDataFrame([] if empty else [("A", 7, 2, 2), ("B", 3, 1, 1)],
                                    "name string, cnt bigint, problem_category_count bigint, problem_type_count bigint")
    cats = spark.createDataFrame([] if empty else [("x", 6), ("y", 4)], "name string, cnt bigint")
    types = spark.createDataFrame([] if empty else [(None, 6), ("t", 4)], "name string, cnt bigint")
    return reports.summary_stats(profile, cats, types, 5)


def test_format_ranking(spark):
    rows = {r["list"]: r for r in reports.format_ranking(_stats(spark)).collect()}
    assert rows["brands"]["prompt_text"] == "A(7条) B(3条) "
    assert rows["problems"]["report_text"] == "x(6条)、y(4条)"
    assert rows["types"]["prompt_text"] == "null(6条) t(4条) "


def test_empty_statistics(spark):
    stats = _stats(spark, empty=True).first()
    assert stats["top_brands"] == [] and stats["total_complaints"] is None and stats["total_brands"] == 0
    report = reports.summary_report(_stats(spark, empty=True)).first()["report"]
    assert "null" in report and "条)" not in report


def test_report_states_facts(spark):
    report = reports.summary_report(_stats(spark)).first()["report"]
    for fact in ["| 10 |", "A：7 条", "x(6条)、y(4条)"]:
        assert fact in report


def test_prompt_json_round_trip(spark):
    # Question text made up for the test, with a quote, backslash, newline and emoji.
    query = 'why "A"\\ is\nhigh 🚗'
    questions = spark.createDataFrame([(1, query), (2, None)], "question_id bigint, query string")
    rows = {r["question_id"]: r for r in reports.question_prompts(questions, _stats(spark), "m").collect()}
    body = json.loads(rows[1]["request_json"])
    assert body["model"] == "m"
    assert body["messages"][1]["content"] == rows[1]["prompt"]
    assert query in rows[1]["prompt"]
    assert json.loads(rows[2]["request_json"])["messages"][1]["content"] == rows[2]["prompt"]


def test_resolve_answers(spark):
    questions = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "question_id bigint, query string")
    # Stored replies made up for the test.
    good = json.dumps({"choices": [{"message": {"content": "第一行\n\"引号\" \\n"}}]}, ensure_ascii=True)
    responses = spark.createDataFrame([(2, False, None), (3, True, good), (4, True, "<html>busy</html>")],
                                      "question_id bigint, ok boolean, body string")
    report = spark.createDataFrame([("R",)], "report string")
    rows = {r["question_id"]: r for r in reports.resolve_answers(questions, responses, report).collect()}
    assert (rows[1]["type"], rows[1]["analysis"]) == ("local", "R")
    assert rows[2]["type"] == "local_fallback" and rows[2]["analysis"].startswith("R\n\n")
    assert (rows[3]["type"], rows[3]["analysis"]) == ("ai", "第一行\n\"引号\" \\n")
    assert (rows[4]["type"], rows[4]["analysis"]) == ("ai", "<html>busy</html>")


def test_brand_mentions(spark):
    questions = spark.createDataFrame([(1, "tell me about BRYNARI and Bry"), (2, None), (3, "nothing")],
                                      "question_id bigint, query string")
    names = spark.createDataFrame([("Brynari ",), ("Bry",), ("B",), (" Brynari",)], "name string")
    got = sorted(tuple(r) for r in reports.question_brand_mentions(questions, names).collect())
    assert got == [(1, "Bry"), (1, "Brynari")]
