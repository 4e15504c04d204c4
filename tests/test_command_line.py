"""The command line: from raw CSV files to rollups, and filtered case lists."""

import pytest
from pyspark.sql import functions as F

from faultline import __main__ as cli
from faultline.sources.files import write_raw_csv
from faultline.sources.tables import case_records
from faultline.sources.versions import read_current, replace_table


def test_case_filters(spark, sf_small, scratch):
    brand = case_records(spark, sf_small).filter("brand != ''").groupBy("brand").count().orderBy(F.desc("count")).first()["brand"]
    cli.main(["case_list_page", sf_small, f"{scratch}/page", "--brand", brand, "--page", "2", "--size", "3"])
    found = spark.read.parquet(f"{scratch}/page")
    assert found.count() == 3 and {r.brand for r in found.select("brand").collect()} == {brand}


def test_filters_of_other_jobs_are_refused(sf_small, scratch):
    with pytest.raises(SystemExit):
        cli.main(["brand_profile", sf_small, f"{scratch}/out", "--page", "2"])


def test_a_failed_run_changes_nothing(spark, sf_small, scratch):
    replace_table(spark.range(5), f"{scratch}/table")
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("made up"))), f"{scratch}/table")
    table = read_current(spark, f"{scratch}/table")
    assert table.count() == 5 and replace_table(table.union(table), f"{scratch}/table").count() == 10
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_current(spark, f"{scratch}/none")


def test_search_from_the_command_line(spark, sf_small, scratch):
    cli.main(["search_page", sf_small, f"{scratch}/found", "--status", "待处理", "--page", "2", "--size", "7"])
    rows = spark.read.parquet(f"{scratch}/found").collect()
    matches = case_records(spark, sf_small).filter("status = '待处理'").orderBy(F.desc("id")).collect()
    assert sorted((r["id"] for r in rows), reverse=True) == [r["id"] for r in matches[7:14]]
    assert {(r["total"], r["total_pages"]) for r in rows} == {(len(matches), -(-len(matches) // 7))}


@pytest.mark.parametrize("wrong", ["0", "-1", "x"])
def test_pages_start_at_one(capsys, sf_small, scratch, wrong):
    for option in ("--page", "--size"):
        with pytest.raises(SystemExit):
            cli.main(["search_page", sf_small, f"{scratch}/found", f"{option}={wrong}"])
        assert "at least 1" in capsys.readouterr().err
