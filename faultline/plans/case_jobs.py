"""Case-table jobs: search, paging, statistics and batch maintenance.

Maintenance jobs write the new case table to a fresh folder (never over
their input) together with a quarantine table of rejected requests and a
one-row summary of what changed, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import cases as case_ops
from faultline.functions.scalars import attach_scalars
from faultline.operators import history, linkage, maintenance, precedents
from faultline.plans.analysis import CLEANED_CTE
from faultline.plans.common import stored_cleaned
from faultline.schemas import STATUS_PENDING
from faultline.session import job_dir
from faultline.sources.tables import case_records, complaint_records, read_table

NOW_CONF = "spark.faultline.now"

# Case statuses used by the reference SQL below: pending and resolved.
_PENDING, _RESOLVED = "待处理", "已处理"

CASE_BRAND_LIST_SQL = "SELECT DISTINCT brand FROM case_records"
CASE_STATS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = '{_PENDING}') AS pending,
       count(*) FILTER (WHERE status = '{_RESOLVED}') AS resolved,
       count(DISTINCT brand) AS brands
FROM case_records
"""
CASE_STATUS_BY_BRAND_SQL = f"""
SELECT brand, count(*) AS total,
       count(*) FILTER (WHERE status = '{_PENDING}') AS pending,
       count(*) FILTER (WHERE status = '{_RESOLVED}') AS resolved,
       count(*) - count(*) FILTER (WHERE status = '{_PENDING}')
                - count(*) FILTER (WHERE status = '{_RESOLVED}') AS other
FROM case_records GROUP BY brand
"""
# Case-table columns as reference SQL returns them: timestamps as plain
# (UTC) timestamps, the form Spark returns.
CASE_COLUMNS_SQL = ("id, complaint_no, brand, series, model, description, problem_category, problem_type, "
                    "complaint_date, status, remark, created_by, CAST(created_at AS TIMESTAMP) AS created_at, "
                    "CAST(updated_at AS TIMESTAMP) AS updated_at")
SEARCH_CASES_SQL = f"SELECT {CASE_COLUMNS_SQL} FROM case_records"
SEARCH_COUNT_SQL = "SELECT count(*) AS total, CAST(ceil(count(*) / 20) AS BIGINT) AS total_pages FROM case_records"
CASE_LIST_PAGE_SQL = f"SELECT {CASE_COLUMNS_SQL} FROM case_records ORDER BY id DESC LIMIT 20"
CASE_RESOLUTION_LAG_SQL = f"""
SELECT brand, count(*) AS resolved, median(lag) AS median_hours, max(lag) AS max_hours
FROM (SELECT brand, (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS lag
      FROM case_records
      WHERE status = '{_RESOLVED}' AND created_at IS NOT NULL AND updated_at IS NOT NULL)
GROUP BY brand
"""
CASES_VS_COMPLAINTS_RECONCILIATION_SQL = CLEANED_CTE + """
, c AS (SELECT brand, count(*) AS clean_cnt FROM clean GROUP BY brand),
k AS (SELECT brand, count(*) AS case_cnt FROM case_records GROUP BY brand),
u AS (SELECT brand, count(*) AS unsynced_cnt FROM clean
      WHERE complaint_id IS NOT NULL
        AND complaint_id NOT IN (SELECT complaint_no FROM case_records WHERE complaint_no IS NOT NULL)
      GROUP BY brand)
SELECT coalesce(c.brand, k.brand) AS brand, coalesce(clean_cnt, 0) AS clean_cnt,
       coalesce(case_cnt, 0) AS case_cnt, coalesce(unsynced_cnt, 0) AS unsynced_cnt,
       coalesce(case_cnt, 0) - coalesce(clean_cnt, 0) AS diff
FROM c FULL JOIN k ON c.brand = k.brand LEFT JOIN u ON coalesce(c.brand, k.brand) = u.brand
"""
_DAY_OK = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND NOT starts_with({c}, '0000')"
_VIOLATIONS = """
list_filter([
  CASE WHEN brand IS NULL THEN 'brand_null' END,
  CASE WHEN length(brand) > 100 THEN 'brand_too_long' END,
  CASE WHEN length(series) > 200 THEN 'series_too_long' END,
  CASE WHEN length(model) > 200 THEN 'model_too_long' END,
  CASE WHEN length(problem_category) > 100 THEN 'category_too_long' END,
  CASE WHEN length(problem_type) > 200 THEN 'type_too_long' END,
  CASE WHEN length(status) > 20 THEN 'status_too_long' END,
  CASE WHEN complaint_date IS NOT NULL AND NOT coalesce(""" + _DAY_OK.format(c="complaint_date") + """
            AND try_strptime(complaint_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END
], lambda x: x IS NOT NULL)
"""
VALIDATE_CASE_BATCH_SQL = f"""
SELECT * FROM (
  SELECT 'insert' AS source, request_id AS request, {_VIOLATIONS} AS violations FROM case_inserts
  UNION ALL
  SELECT 'update' AS source, seq AS request, {_VIOLATIONS} AS violations FROM case_updates
) WHERE len(violations) > 0
"""
ASSIGN_CASE_IDS_SQL = f"""
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM case_records)
       + row_number() OVER (ORDER BY submitted_at, request_id) AS id
FROM case_inserts WHERE len({_VIOLATIONS}) = 0
"""
DELETE_CASES_SQL = f"SELECT {CASE_COLUMNS_SQL} FROM case_records WHERE id NOT IN (SELECT id FROM case_deletes)"
UPDATE_REQUEST_OUTCOMES_SQL = f"""
WITH v AS (SELECT *, len({_VIOLATIONS}) > 0 AS bad FROM case_updates),
top AS (SELECT id, max(seq) AS top_seq FROM v WHERE NOT bad GROUP BY id)
SELECT 'update' AS kind, v.seq AS request, v.id,
       CASE WHEN v.bad THEN 'rejected'
            WHEN v.id NOT IN (SELECT id FROM case_records) THEN 'unknown_id'
            WHEN v.id IN (SELECT id FROM case_deletes) THEN 'deleted'
            WHEN v.seq < top.top_seq THEN 'superseded'
            ELSE 'applied' END AS outcome
FROM v LEFT JOIN top ON top.id = v.id
UNION ALL
SELECT 'delete', row_number() OVER (ORDER BY requested_at NULLS LAST, id NULLS LAST, operator NULLS LAST), id,
       CASE WHEN id IN (SELECT id FROM case_records) THEN 'deleted' ELSE 'unknown_id' END
FROM case_deletes
"""

# The statements below take the run's ``now`` as ``{now}`` (a timestamp
# literal such as TIMESTAMP '2025-01-01 00:00:00').


def _day_parse(col: str) -> str:
    return ("CASE WHEN " + _DAY_OK.format(c=col) + f" THEN try_strptime({col}, '%Y-%m-%d')::DATE END")


_CASE_COLS = ("id, complaint_no, brand, series, model, description, problem_category, problem_type, "
              "complaint_date, status, remark, created_by, created_at, updated_at")
_NEW_INSERTS = f"""
new_cases AS (
  SELECT (SELECT coalesce(max(id), 0) FROM case_records)
         + row_number() OVER (ORDER BY submitted_at, request_id) AS id,
         CAST(NULL AS VARCHAR) AS complaint_no, brand, series, model, description, problem_category, problem_type,
         {_day_parse("complaint_date")} AS complaint_date,
         coalesce(status, '{_PENDING}') AS status, CAST(NULL AS VARCHAR) AS remark,
         coalesce(operator, 'system') AS created_by, {{now}} AS created_at, {{now}} AS updated_at
  FROM case_inserts WHERE len({_VIOLATIONS}) = 0
)"""
INSERT_CASES_SQL_TEMPLATE = "WITH " + _NEW_INSERTS + f"""
SELECT {_CASE_COLS} FROM case_records UNION ALL SELECT * FROM new_cases
"""
_UPDATED = f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
    FROM case_updates WHERE len({_VIOLATIONS}) = 0) WHERE rn = 1
), edited AS (
  SELECT c.id, c.complaint_no,
         CASE WHEN w.id IS NULL THEN c.brand ELSE w.brand END AS brand,
         CASE WHEN w.id IS NULL THEN c.series ELSE w.series END AS series,
         CASE WHEN w.id IS NULL THEN c.model ELSE w.model END AS model,
         CASE WHEN w.id IS NULL THEN c.description ELSE w.description END AS description,
         CASE WHEN w.id IS NULL THEN c.problem_category ELSE w.problem_category END AS problem_category,
         CASE WHEN w.id IS NULL THEN c.problem_type ELSE w.problem_type END AS problem_type,
         CASE WHEN w.id IS NULL THEN c.complaint_date ELSE {_day_parse("w.complaint_date")} END AS complaint_date,
         CASE WHEN w.id IS NULL THEN c.status ELSE coalesce(w.status, '{_PENDING}') END AS status,
         CASE WHEN w.id IS NULL THEN c.remark ELSE coalesce(w.remark, '') END AS remark,
         c.created_by, c.created_at, c.updated_at, w.id IS NOT NULL AS matched
  FROM {{base}} c LEFT JOIN winners w ON w.id = c.id
), updated AS (
  SELECT e.id, e.complaint_no, e.brand, e.series, e.model, e.description, e.problem_category, e.problem_type,
         e.complaint_date, e.status, e.remark, e.created_by, e.created_at,
         CASE WHEN e.matched AND (
           e.brand IS DISTINCT FROM c.brand OR e.series IS DISTINCT FROM c.series OR e.model IS DISTINCT FROM c.model
           OR e.description IS DISTINCT FROM c.description OR e.problem_category IS DISTINCT FROM c.problem_category
           OR e.problem_type IS DISTINCT FROM c.problem_type OR e.complaint_date IS DISTINCT FROM c.complaint_date
           OR e.status IS DISTINCT FROM c.status OR e.remark IS DISTINCT FROM c.remark)
         THEN {{now}} ELSE e.updated_at END AS updated_at
  FROM edited e JOIN {{base}} c ON c.id = e.id
)"""
UPDATE_CASES_SQL_TEMPLATE = "WITH " + _UPDATED.replace("{base}", "case_records") + " SELECT * FROM updated"
APPLY_CASE_CHANGES_SQL_TEMPLATE = ("WITH remaining AS (SELECT * FROM case_records WHERE id NOT IN (SELECT id FROM case_deletes)), "
                                   + _UPDATED.replace("{base}", "remaining") + ", " + _NEW_INSERTS
                                   + " SELECT * FROM updated UNION ALL SELECT * FROM new_cases")
SYNC_CASES_SQL_TEMPLATE = CLEANED_CTE + f"""
, missing AS (
  SELECT * FROM clean WHERE complaint_id IS NOT NULL
    AND complaint_id NOT IN (SELECT complaint_no FROM case_records WHERE complaint_no IS NOT NULL)
)
SELECT {_CASE_COLS} FROM case_records
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM case_records) + row_number() OVER (ORDER BY complaint_id) AS id,
       complaint_id AS complaint_no, brand, series, model, description, problem_category, problem_type,
       {_day_parse("complaint_date")} AS complaint_date, '{_PENDING}' AS status,
       CAST(NULL AS VARCHAR) AS remark, CAST(NULL AS VARCHAR) AS created_by, {{now}} AS created_at, {{now}} AS updated_at
FROM missing
"""
# Counts of a change batch; ``now`` only marks rows whose fields changed,
# so any instant later than every stored timestamp gives the same counts.
CASE_CHANGE_SUMMARY_SQL = ("WITH remaining AS (SELECT * FROM case_records WHERE id NOT IN (SELECT id FROM case_deletes)), "
                           + _UPDATED.replace("{base}", "remaining").replace("{now}", "TIMESTAMPTZ '9999-12-31 00:00:00+00'")
                           + ", " + _NEW_INSERTS.replace("{now}", "TIMESTAMPTZ '9999-12-31 00:00:00+00'") + f"""
SELECT (SELECT count(*) FROM new_cases) AS inserted,
       (SELECT count(*) FROM updated u JOIN remaining r ON r.id = u.id
        WHERE u.updated_at IS DISTINCT FROM r.updated_at) AS updated,
       (SELECT count(*) FROM case_records WHERE id IN (SELECT id FROM case_deletes)) AS deleted,
       (SELECT count(*) FROM ({VALIDATE_CASE_BATCH_SQL})) AS rejected
""")
PENDING_NOISE_CASES_SQL = f"""
SELECT {CASE_COLUMNS_SQL}, total, CAST(ceil(total / 20) AS BIGINT) AS total_pages
FROM (SELECT *, count(*) OVER () AS total FROM case_records
      WHERE status = '{_PENDING}' AND (description ILIKE '%异响%' OR series ILIKE '%异响%' OR model ILIKE '%异响%'))
ORDER BY id DESC LIMIT 20 OFFSET 20
"""
CASE_VERSION_HISTORY_SQL = f"""
WITH gone AS (SELECT id, min(requested_at) AS deleted_at FROM case_deletes GROUP BY id),
states AS (
  SELECT id, CAST(NULL AS BIGINT) AS seq, brand, series, model, description, problem_category, problem_type,
         complaint_date, status, remark, updated_at AS valid_from FROM case_records
  UNION ALL
  SELECT u.id, u.seq, u.brand, u.series, u.model, u.description, u.problem_category, u.problem_type,
         {_day_parse("u.complaint_date")}, coalesce(u.status, '{_PENDING}'), coalesce(u.remark, ''), u.submitted_at
  FROM (SELECT * FROM case_updates WHERE len({_VIOLATIONS}) = 0) u
  LEFT JOIN gone ON gone.id = u.id
  WHERE u.id IN (SELECT id FROM case_records) AND (deleted_at IS NULL OR u.submitted_at <= deleted_at)),
versions AS (
  SELECT * FROM (
    SELECT *, {{'b': brand, 's': series, 'm': model, 'd': description, 'c': problem_category, 't': problem_type,
                'day': complaint_date, 'st': status, 'r': remark}} AS fields,
           lag(fields) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS earlier
    FROM states)
  WHERE seq IS NULL OR fields IS DISTINCT FROM earlier)
SELECT v.id, row_number() OVER w AS version, seq, brand, series, model, description, problem_category, problem_type,
       complaint_date, status, remark, CAST(valid_from AS TIMESTAMP) AS valid_from,
       CAST(CASE WHEN row_number() OVER w = count(*) OVER (PARTITION BY v.id) THEN deleted_at
                 ELSE lead(valid_from) OVER w END AS TIMESTAMP) AS valid_to
FROM versions v LEFT JOIN gone ON gone.id = v.id
WINDOW w AS (PARTITION BY v.id ORDER BY seq NULLS FIRST)
"""
COMPLAINT_TRACKING_SQL = CLEANED_CTE + f"""
, own AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY complaint_no ORDER BY id) AS place
                         FROM case_records WHERE complaint_no IS NOT NULL) WHERE place = 1),
valid AS (SELECT * FROM case_updates WHERE len({_VIOLATIONS}) = 0),
ids AS (SELECT complaint_id FROM complaint_records WHERE complaint_id IS NOT NULL UNION SELECT complaint_no FROM own),
known AS (
  SELECT i.complaint_id, own.id AS case_id, own.created_at,
         (SELECT min(r.ingested_at) FROM complaint_records r WHERE r.complaint_id = i.complaint_id) AS landed_at,
         (SELECT count(DISTINCT v.seq) FROM valid v WHERE v.id = own.id) AS edits,
         (SELECT arg_max(coalesce(v.status, '{_PENDING}'), v.seq) FROM valid v WHERE v.id = own.id) AS edited, own.status AS first_status
  FROM ids i LEFT JOIN own ON own.complaint_no = i.complaint_id),
settled AS (SELECT *, CASE WHEN edits > 0 THEN edited ELSE first_status END AS status FROM known)
SELECT complaint_id,
       CASE WHEN case_id IN (SELECT id FROM case_deletes) THEN 'deleted'
            WHEN status = '{_RESOLVED}' THEN 'resolved' WHEN status = '{_PENDING}' THEN 'pending'
            WHEN case_id IS NOT NULL THEN 'other'
            WHEN complaint_id IN (SELECT complaint_id FROM clean WHERE complaint_id IS NOT NULL) THEN 'no_case'
            ELSE 'rejected' END AS stage,
       CAST(landed_at AS TIMESTAMP) AS landed_at, case_id, CAST(created_at AS TIMESTAMP) AS opened_at, edits, status
FROM settled
"""
CASE_BACKLOG_AGING_SQL_TEMPLATE = f"""
SELECT brand, bucket, count(*) AS cases, min(created_at) AS oldest FROM (
  SELECT brand, created_at,
         CASE WHEN created_at IS NULL THEN 'unknown'
              WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
              WHEN age <= 90 THEN '31-90' ELSE '91+' END AS bucket
  FROM (SELECT brand, created_at,
               floor((epoch_us({{now}}) - epoch_us(created_at)) / 86400000000) AS age
        FROM case_records WHERE status = '{_PENDING}'))
GROUP BY brand, bucket
"""


CASE_SYNC_LAG_SQL = """
SELECT brand, count(*) AS cases, avg(lag_days) AS mean_days, median(lag_days) AS median_days, max(lag_days) AS max_days
FROM (SELECT brand,
             CAST(floor((epoch_us(created_at) - epoch_us(CAST(complaint_date AS TIMESTAMP))) / 86400000000) AS BIGINT)
               AS lag_days
      FROM case_records
      WHERE complaint_no IS NOT NULL AND complaint_date IS NOT NULL AND created_at IS NOT NULL)
GROUP BY brand
"""


def resolve_now(spark: SparkSession) -> Column:
    """The job's ``now``: the ``spark.faultline.now`` setting when given (for
    repeatable runs), else the query's current timestamp."""
    try:
        fixed = spark.conf.get(NOW_CONF)
    except Exception:
        fixed = None
    return F.lit(fixed).cast("timestamp") if fixed else F.current_timestamp()


def search_cases(spark: SparkSession, data_dir: str, keyword: str = "", brand: str = "",
                 status: str = "") -> DataFrame:
    """Cases matching keyword, brand and status; empty filters are off."""
    return case_ops.search_cases(case_records(spark, data_dir), keyword, brand, status)


def case_list_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 20, keyword: str = "",
                   brand: str = "", status: str = "") -> DataFrame:
    """One page of matching cases, newest id first."""
    return case_ops.case_list_page(case_records(spark, data_dir), page, size, keyword, brand, status)


def search_count(spark: SparkSession, data_dir: str, size: int = 20, keyword: str = "", brand: str = "",
                 status: str = "") -> DataFrame:
    """Number of matching cases and of pages of ``size`` rows."""
    return case_ops.search_count(case_records(spark, data_dir), size, keyword, brand, status)


def case_brand_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct case brands, ascending, for the brand filter."""
    return case_ops.case_brand_list(case_records(spark, data_dir))


def case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cases, pending, resolved and distinct brands."""
    return case_ops.case_stats(case_records(spark, data_dir))


def case_status_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: all, pending, resolved and other cases."""
    return case_ops.case_status_by_brand(case_records(spark, data_dir))


def case_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending cases per brand by age bucket, with the oldest creation time."""
    return case_ops.case_backlog_aging(case_records(spark, data_dir), resolve_now(spark))


def case_resolution_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved cases per brand with exact median and largest hours to resolution."""
    return case_ops.case_resolution_lag(case_records(spark, data_dir))


def cases_vs_complaints_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: cleaned complaints, cases, complaints never synced, difference."""
    return case_ops.cases_vs_complaints(stored_cleaned(spark, data_dir), case_records(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "case_inserts"), read_table(spark, data_dir, "case_updates"),
            read_table(spark, data_dir, "case_deletes"))


def _write_quarantine(spark: SparkSession, folder: str, inserts: DataFrame, updates: DataFrame) -> None:
    maintenance.validate_case_batch(inserts, updates).write.parquet(f"{folder}/rejected_requests")


def _write_table(spark: SparkSession, folder: str, table: DataFrame) -> DataFrame:
    path = f"{folder}/cases"
    table.write.parquet(path)
    return spark.read.parquet(path)


def validate_case_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update requests that break the case table's constraints,
    written to a quarantine table and returned."""
    inserts, updates, _ = _requests(spark, data_dir)
    folder = job_dir(spark, "validate_case_batch", fresh=True)
    _write_quarantine(spark, folder, inserts, updates)
    return spark.read.parquet(f"{folder}/rejected_requests")


def assign_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id each valid insert request receives, above every existing id."""
    inserts, _, _ = _requests(spark, data_dir)
    return maintenance.assign_case_ids(case_records(spark, data_dir), inserts).select("request_id", "id")


def insert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add valid new-case requests with defaults; quarantine the rest; write the new table."""
    inserts, updates, _ = _requests(spark, data_dir)
    folder = job_dir(spark, "insert_cases", fresh=True)
    _write_quarantine(spark, folder, inserts, updates.limit(0))
    return _write_table(spark, folder, maintenance.insert_cases(case_records(spark, data_dir), inserts,
                                                                resolve_now(spark)))


def update_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest valid edit per case (full replacement); quarantine the rest; write the new table."""
    inserts, updates, _ = _requests(spark, data_dir)
    folder = job_dir(spark, "update_cases", fresh=True)
    _write_quarantine(spark, folder, inserts.limit(0), updates)
    return _write_table(spark, folder, maintenance.update_cases(case_records(spark, data_dir), updates,
                                                                resolve_now(spark)))


def delete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the cases named in delete requests and write the new table."""
    _, _, deletes = _requests(spark, data_dir)
    folder = job_dir(spark, "delete_cases", fresh=True)
    return _write_table(spark, folder, maintenance.delete_cases(case_records(spark, data_dir), deletes))


def apply_case_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of insert, edit and delete requests, quarantine the
    rejected ones, write the new case table and a summary of the counts
    inserted, updated, deleted and rejected."""
    cases = case_records(spark, data_dir)
    inserts, updates, deletes = _requests(spark, data_dir)
    folder = job_dir(spark, "apply_case_changes", fresh=True)
    _write_quarantine(spark, folder, inserts, updates)
    result = _write_table(spark, folder, maintenance.apply_case_changes(cases, inserts, updates, deletes,
                                                                        resolve_now(spark)))
    rejected = spark.read.parquet(f"{folder}/rejected_requests")
    change_summary(cases, result, rejected).write.parquet(f"{folder}/summary")
    return result


def change_summary(before: DataFrame, after: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """One row: cases inserted, updated (updated_at moved), deleted, and
    requests rejected by validation."""
    joined = (before.select("id", F.col("updated_at").alias("_old"), F.lit(True).alias("_was"))
              .join(after.select("id", F.col("updated_at").alias("_new"), F.lit(True).alias("_is")), "id", "full"))
    was, is_ = F.col("_was").isNotNull(), F.col("_is").isNotNull()
    counts = joined.agg(
        F.count_if(~was & is_).cast("bigint").alias("inserted"),
        F.count_if(was & is_ & ~F.col("_old").eqNullSafe(F.col("_new"))).cast("bigint").alias("updated"),
        F.count_if(was & ~is_).cast("bigint").alias("deleted"))
    if rejected is None:
        return counts.withColumn("rejected", F.lit(0).cast("bigint"))
    return attach_scalars(counts, rejected.agg(F.count(F.lit(1)).alias("rejected")))


def case_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one change batch: cases inserted, updated and deleted, and
    requests rejected."""
    cases = case_records(spark, data_dir)
    inserts, updates, deletes = _requests(spark, data_dir)
    after = maintenance.apply_case_changes(cases, inserts, updates, deletes, resolve_now(spark))
    return change_summary(cases, after, maintenance.validate_case_batch(inserts, updates))


def sync_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cleaned complaints not yet in the case table; written to a new
    folder with a one-row count of rows added."""
    cases = case_records(spark, data_dir)
    folder = job_dir(spark, "sync_cases", fresh=True)
    result = _write_table(spark, folder, maintenance.sync_cases(cases, stored_cleaned(spark, data_dir),
                                                                resolve_now(spark)))
    result.join(cases.select("id"), "id", "left_anti").agg(F.count(F.lit(1)).alias("added")) \
        .write.parquet(f"{folder}/summary")
    return result


def update_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to each update and delete request of the batch."""
    _, updates, deletes = _requests(spark, data_dir)
    return maintenance.update_request_outcomes(case_records(spark, data_dir), updates, deletes)


def case_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, days from complaint day to case creation for synced cases."""
    return case_ops.case_sync_lag(case_records(spark, data_dir))


def search_page(spark: SparkSession, data_dir: str, keyword: str = "", brand: str = "", status: str = "",
                page: int = 1, size: int = 20) -> DataFrame:
    """One page of a case search together with its totals."""
    return case_ops.search_page(case_records(spark, data_dir), keyword, brand, status, page, size)


def pending_noise_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second page of pending cases about abnormal noise, with the totals."""
    return search_page(spark, data_dir, keyword="异响", status=STATUS_PENDING, page=2)


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each case went through, and when it held."""
    _, updates, deletes = _requests(spark, data_dir)
    return history.case_versions(case_records(spark, data_dir), updates, deletes)


def manual_case_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-entered cases that probably repeat a complaint on file."""
    return linkage.match_cases(case_records(spark, data_dir), stored_cleaned(spark, data_dir))


def similar_resolved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending case the three most similar resolved ones and their remarks."""
    return precedents.resolved_precedents(case_records(spark, data_dir))


def complaint_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each complaint stands, from landing and cleaning to its case and outcome."""
    _, updates, deletes = _requests(spark, data_dir)
    return history.track_complaints(complaint_records(spark, data_dir), stored_cleaned(spark, data_dir),
                                    case_records(spark, data_dir), updates, deletes)
