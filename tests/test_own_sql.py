"""SQL that analysts write themselves, from the command line to a CSV file."""

import pytest

from faultline import __main__ as cli
from faultline.plans import own_sql
from faultline.plans.common import data_tag
from faultline.session import job_dir
from faultline.sources.versions import current
from tests.oracle import assert_same, duck


def saved(spark, folder):
    return spark.read.csv(current(spark, folder), header=True, multiLine=True, escape='"')


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_symptoms_across_series(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = own_sql.symptoms_across_series(spark, data_dir)
    assert_same(rows, duck(data_dir), own_sql.SYMPTOMS_ACROSS_SERIES_SQL)
    texts = lambda df: sorted(tuple(str(v) for v in r) for r in df.collect())
    assert texts(saved(spark, job_dir(spark, f"answers/{data_tag(data_dir)}"))) == texts(rows)


def test_query_as_text_or_file(spark, sf_small, scratch):
    cli.main(["ask", sf_small, f"{scratch}/out", "--sql", "SELECT name, cnt FROM series_analysis ORDER BY cnt DESC, name LIMIT 3;"])
    assert saved(spark, f"{scratch}/out").columns == ["name", "cnt"] and saved(spark, f"{scratch}/out").count() == 3
    with open(f"{scratch}/query.sql", "w") as file:
        file.write("WITH days AS (SELECT * FROM daily_trend)\nSELECT sum(cnt) AS n FROM days -- all of them\n")
    cli.main(["ask", sf_small, f"{scratch}/out", "--sql-file", f"{scratch}/query.sql"])
    assert int(saved(spark, f"{scratch}/out").first()["n"]) == own_sql.answer(spark, sf_small, "SELECT * FROM complaints").count()


@pytest.mark.parametrize("query,said", [
    ("DROP VIEW complaints", "one reading query"), ("SELECT 1; SELECT 2", "one reading query"), ("", "one reading query"),
    ("SELECT 1) UNION (SELECT 2", "one reading query"), ("INSERT INTO complaints SELECT * FROM complaints", "one reading query"),
    ("SELECT * FROM no_such_table", "no_such_table"), ("SELECT no_such_column FROM complaints", "no_such_column")])
def test_other_texts_are_refused(spark, sf_small, query, said):
    with pytest.raises(ValueError, match=said):
        own_sql.answer(spark, sf_small, query)
    assert spark.catalog.tableExists("complaints")


def test_ask_needs_a_query(capsys, sf_small, scratch):
    for arguments in (["ask", sf_small, f"{scratch}/out"], ["brand_profile", sf_small, f"{scratch}/out", "--sql", "SELECT 1"]):
        with pytest.raises(SystemExit):
            cli.main(arguments)
        assert "--sql" in capsys.readouterr().err
