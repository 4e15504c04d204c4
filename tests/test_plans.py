"""Physical-plan checks: pruned scans, pushed filters, top-k and no Python
evaluation on the hot paths."""

from faultline.operators import cases as case_ops
from faultline.operators import cleaning, ranking, rollups
from faultline.sources.tables import case_records, raw_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_stats_reads_two_columns(spark, sf_small):
    plan = _plan(case_ops.case_stats(case_records(spark, sf_small)))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "brand" in schema and "status" in schema and "description" not in schema


def test_brand_filter_reaches_scan(spark, sf_small):
    plan = _plan(case_ops.search_cases(case_records(spark, sf_small), brand="Brynari"))
    assert "PushedFilters" in plan and "EqualTo(brand,Brynari)" in plan


def test_top_k_is_a_bounded_sort(spark, sf_small):
    clean = cleaning.clean_complaints(raw_records(spark, sf_small))
    plan = _plan(ranking.top_brands(rollups.brand_profile(clean), 20))
    assert "TakeOrderedAndProject" in plan


def test_rollups_stay_in_the_jvm(spark, sf_small):
    clean = cleaning.clean_complaints(raw_records(spark, sf_small))
    for build in rollups.ROLLUP_BUILDERS.values():
        plan = _plan(build(clean))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_aggregates_partially(spark, sf_small):
    plan = _plan(cleaning.clean_complaints(raw_records(spark, sf_small)))
    assert "partial_min" in plan and "Window" not in plan
