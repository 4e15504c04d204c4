import pytest

from faultline.plans import analysis
from tests.oracle import assert_same, duck

CASES = [
    ("clean_complaints", analysis.CLEAN_COMPLAINTS_SQL),
    ("clean_audit", analysis.CLEAN_AUDIT_SQL),
    ("brand_profile", analysis.BRAND_PROFILE_SQL),
    ("series_counts", analysis.SERIES_COUNTS_SQL),
    ("category_counts", analysis.CATEGORY_COUNTS_SQL),
    ("type_counts", analysis.TYPE_COUNTS_SQL),
    ("brand_category_counts", analysis.BRAND_CATEGORY_COUNTS_SQL),
    ("daily_trend", analysis.DAILY_TREND_SQL),
    ("dimension_summary", analysis.DIMENSION_SUMMARY_SQL),
    ("rollup_totals", analysis.ROLLUP_TOTALS_SQL),
    ("top_brands", analysis.TOP_BRANDS_SQL),
    ("top_series", analysis.TOP_SERIES_SQL),
    ("ranked_categories", analysis.RANKED_CATEGORIES_SQL),
    ("top_types", analysis.TOP_TYPES_SQL),
    ("top_cells", analysis.TOP_CELLS_SQL),
    ("category_share", analysis.CATEGORY_SHARE_SQL),
    ("type_pareto", analysis.TYPE_PARETO_SQL),
    ("rejected_complaints", analysis.REJECTED_COMPLAINTS_SQL),
    ("series_profile", analysis.SERIES_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(analysis, name)(spark, data_dir), duck(data_dir), sql)
