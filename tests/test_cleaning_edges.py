"""Cleaning and rollups on a small hand-written CSV with dirty rows."""

import os

from faultline.operators import cleaning, rollups
from faultline.sources.files import read_raw_csv

# Header names are wrong on purpose: columns bind by position.
EDGE_CSV = """h1,h2,h3,h4,h5,h6,h7,h8
1,甲,S1,M1,"noise, front",body,rattle,2024-04-01
1,甲,S1,M1,"noise, front",body,rattle,2024-04-01
2,甲,S2,M2,Oil Leak,engine,leak,2024-04-01
3,,S1,M1,invalid twin,body,rattle,2024-04-03
3,甲,,M1,valid twin,body,,2024-04-03
4,Beta,S3,M3,conflict wins,body,crack,2024-04-03
4,beta,S3,M3,conflict loses,engine,leak,2024-04-03
5,beta,S3,M3,100% worn,tyre,wear,2024-4-9
6,Beta,S3,M3,empty category,"",crack,2024-04-03
7,Beta,S3,M3,short row,body
8, ,S4,M4,blank brand,body,crack,unknown
,Beta,S3,M3,no id a,engine,leak,2024-04-10
,Beta,S3,M3,no id b,engine,leak,2024-04-10
9,甲,S1,M1,long row,body,rattle,2024-04-10,extra
"""


def _raw(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    return read_raw_csv(spark, path)


def test_counts_through_cleaning(spark, scratch):
    raw = _raw(spark, scratch)
    assert raw.count() == 14
    assert cleaning.filter_required(raw).count() == 11
    clean = cleaning.clean_complaints(raw)
    assert clean.count() == 8
    assert cleaning.clean_complaints(clean).count() == 8


def test_survivors(spark, scratch):
    clean = {r["complaint_id"]: r for r in cleaning.clean_complaints(_raw(spark, scratch)).collect()}
    assert clean["3"]["description"] == "valid twin"
    assert clean["4"]["description"] == "conflict wins"
    assert clean[None]["description"] == "no id a"
    assert clean["9"]["complaint_date"] == "2024-04-10"


def test_rollups_in_order(spark, scratch):
    clean = cleaning.clean_complaints(_raw(spark, scratch))
    def rows(name):
        return [tuple(r) for r in rollups.ordered_rollup(name, clean).collect()]

    assert rows("brand_profile") == [("甲", 4, 2, 2), ("Beta", 2, 2, 2), (" ", 1, 1, 1), ("beta", 1, 1, 1)]
    assert rows("series_counts") == [("S3", 3), ("S1", 2), ("S2", 1), ("S4", 1), (None, 1)]
    assert rows("category_counts") == [("body", 5), ("engine", 2), ("tyre", 1)]
    assert rows("type_counts") == [("crack", 2), ("leak", 2), ("rattle", 2), ("wear", 1), (None, 1)]
    assert rows("brand_category_counts") == [("甲", "body", 3), (" ", "body", 1), ("Beta", "body", 1),
                                             ("Beta", "engine", 1), ("beta", "tyre", 1), ("甲", "engine", 1)]
    assert rows("daily_trend") == [("2024-04-01", 2), ("2024-04-03", 2), ("2024-04-10", 2),
                                   ("2024-4-9", 1), ("unknown", 1)]


def test_rejected_plus_clean_is_raw(spark, sf_odd):
    from faultline.sources.tables import complaint_records
    records = complaint_records(spark, sf_odd)
    clean = cleaning.clean_complaints(records)
    rejected = cleaning.rejected_records(records)
    assert rejected.count() + clean.count() == records.count()


def test_rollup_sums_equal_clean_count(spark, sf_odd):
    from faultline.sources.tables import raw_records
    clean = cleaning.clean_complaints(raw_records(spark, sf_odd))
    n = clean.count()
    for name, build in rollups.ROLLUP_BUILDERS.items():
        assert build(clean).agg({"cnt": "sum"}).first()[0] == n, name
