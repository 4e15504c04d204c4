"""Case maintenance jobs against reference SQL with a fixed ``now``."""

import pytest

import faultline.plans.case_jobs as case_jobs
from tests.oracle import assert_same, duck

NOW = "2025-01-01 00:00:00"

CASES = ["insert_cases", "update_cases", "apply_case_changes", "sync_cases", "case_backlog_aging"]


@pytest.fixture()
def fixed_now(spark):
    spark.conf.set(case_jobs.NOW_CONF, NOW)
    yield
    spark.conf.unset(case_jobs.NOW_CONF)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, fixed_now, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(case_jobs, name.upper() + "_SQL_TEMPLATE").replace("{now}", f"TIMESTAMP '{NOW}'")
    assert_same(getattr(case_jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_change_summary_counts(spark, sf_odd, fixed_now):
    con = duck(sf_odd)
    row = case_jobs.case_change_summary(spark, sf_odd).first()
    before = con.sql("SELECT count(*) FROM case_records").fetchall()[0][0]
    deleted = con.sql("SELECT count(*) FROM case_records WHERE id IN (SELECT id FROM case_deletes)").fetchall()[0][0]
    rejected = con.sql(case_jobs.VALIDATE_CASE_BATCH_SQL.replace("SELECT * FROM (", "SELECT count(*) FROM (", 1)).fetchall()[0][0]
    after = case_jobs.apply_case_changes(spark, sf_odd).count()
    assert row["deleted"] == deleted and row["rejected"] == rejected
    assert before - deleted + row["inserted"] == after
