"""Case-table maintenance as table + change batch -> new table.

Inserts, edits and deletes arrive as request tables. Each operator returns
the new case table as a DataFrame built from joins: a left-anti join for
deletes, a left join against the winning edit per case for updates, and a
union with newly numbered rows for inserts. Results are written to a new
location by the caller, never over the table they were read from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import parse_day
from faultline.operators.ids import dense_sequence
from faultline.schemas import (CASE_COLUMNS, CASE_LENGTH_LIMITS, DEFAULT_OPERATOR,
                               EDITABLE_COLUMNS, STATUS_PENDING)


def moment(now) -> Column:
    if now is None:
        return F.current_timestamp()
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def violations() -> Column:
    """Constraint violations of a request row, in a fixed order."""
    checks = [F.when(F.col("brand").isNull(), F.lit("brand_null"))]
    checks += [F.when(F.char_length(col) > limit, F.lit(code)) for code, col, limit in CASE_LENGTH_LIMITS]
    checks.append(F.when(F.col("complaint_date").isNotNull() & parse_day("complaint_date").isNull(),
                         F.lit("bad_date")))
    return F.array_compact(F.array(*checks))


def with_violations(requests: DataFrame) -> DataFrame:
    return requests.withColumn("violations", violations())


def valid_only(requests: DataFrame) -> DataFrame:
    return with_violations(requests).filter(F.size("violations") == 0).drop("violations")


def validate_case_batch(inserts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every insert or update request with at least one violation."""
    ins = with_violations(inserts).select(F.lit("insert").alias("source"),
                                          F.col("request_id").alias("request"), "violations")
    upd = with_violations(updates).select(F.lit("update").alias("source"),
                                          F.col("seq").alias("request"), "violations")
    return ins.unionByName(upd).filter(F.size("violations") > 0)


def highest_id(cases: DataFrame) -> DataFrame:
    """One row: the highest case id, or 0 for an empty table."""
    return cases.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))


def assign_case_ids(cases: DataFrame, inserts: DataFrame) -> DataFrame:
    """Ids for valid insert requests, by submission time then request id,
    continuing above every existing id."""
    valid = valid_only(inserts)
    order = [F.col("submitted_at").asc_nulls_last(), F.col("request_id").asc()]
    return dense_sequence(valid, order, highest_id(cases))


def new_cases_from_inserts(numbered: DataFrame, now) -> DataFrame:
    """Case rows for numbered insert requests: no complaint number, the day
    parsed, status pending unless sent, no remark, the operator (or
    ``system``) as creator, and both timestamps ``now``."""
    return numbered.select(
        "id", F.lit(None).cast("string").alias("complaint_no"),
        "brand", "series", "model", "description", "problem_category", "problem_type",
        parse_day("complaint_date").alias("complaint_date"),
        F.coalesce("status", F.lit(STATUS_PENDING)).alias("status"),
        F.lit(None).cast("string").alias("remark"),
        F.coalesce("operator", F.lit(DEFAULT_OPERATOR)).alias("created_by"),
        moment(now).alias("created_at"), moment(now).alias("updated_at"))


def insert_cases(cases: DataFrame, inserts: DataFrame, now) -> DataFrame:
    """Existing cases plus one new case per valid insert request."""
    new = new_cases_from_inserts(assign_case_ids(cases, inserts), now)
    return cases.select(*CASE_COLUMNS).unionByName(new)


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per case id, the valid edit request with the highest seq.

    ``max_by`` is aggregated partially in every task, so a case edited many
    times does not concentrate in one task. A ``processed_at`` column is
    carried along.
    """
    fields = EDITABLE_COLUMNS + ["seq"] + [c for c in updates.columns if c == "processed_at"]
    return (valid_only(updates).groupBy("id")
            .agg(F.max_by(F.struct(*fields), "seq").alias("w"))
            .select("id", *[F.col("w").getField(c).alias(f"new_{c}") for c in fields]))


def update_cases(cases: DataFrame, updates: DataFrame, now=None) -> DataFrame:
    """Apply the winning edit of each existing case.

    An edit replaces all nine editable fields: NULL writes NULL, except that
    status falls back to pending and remark to the empty string. updated_at
    moves only when some field actually changes: to the edit's own
    ``processed_at`` where the requests have one, else to ``now``.
    """
    w = winning_updates(updates)
    joined = cases.select(*CASE_COLUMNS).join(w, "id", "left")
    edited_at = F.col("new_processed_at") if "new_processed_at" in w.columns else moment(now)
    matched = F.col("new_seq").isNotNull()
    new_vals = {c: F.col(f"new_{c}") for c in EDITABLE_COLUMNS}
    new_vals["complaint_date"] = parse_day("new_complaint_date")
    new_vals["status"] = F.coalesce(F.col("new_status"), F.lit(STATUS_PENDING))
    new_vals["remark"] = F.coalesce(F.col("new_remark"), F.lit(""))
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(v) for c, v in new_vals.items()])
    out = []
    for c in CASE_COLUMNS:
        if c in new_vals:
            out.append(F.when(matched, new_vals[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(matched & changed, edited_at).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_cases(cases: DataFrame, deletes: DataFrame) -> DataFrame:
    """Cases whose id appears in no delete request."""
    return cases.join(deletes.select("id"), "id", "left_anti").select(*CASE_COLUMNS)


def apply_case_changes(cases: DataFrame, inserts: DataFrame, updates: DataFrame,
                       deletes: DataFrame, now) -> DataFrame:
    """The case table after one batch of inserts, edits and deletes.

    Deletes win whatever the request order; edits reach only surviving
    cases; inserts take ids above every id of the starting table.
    """
    kept = update_cases(delete_cases(cases, deletes), updates, now)
    new = new_cases_from_inserts(assign_case_ids(cases, inserts), now)
    return kept.unionByName(new)


def project_cases(complaints: DataFrame, ids: str = "id", now=None) -> DataFrame:
    """Cleaned complaints in case-table form: ``complaint_no`` from the
    complaint id, the day parsed, status pending, no remark or operator,
    and both timestamps ``now``. ``ids`` names an id column already on the
    rows."""
    return complaints.select(
        F.col(ids).alias("id"), F.col("complaint_id").alias("complaint_no"),
        "brand", "series", "model", "description", "problem_category", "problem_type",
        parse_day("complaint_date").alias("complaint_date"),
        F.lit(STATUS_PENDING).alias("status"), F.lit(None).cast("string").alias("remark"),
        F.lit(None).cast("string").alias("created_by"),
        moment(now).alias("created_at"), moment(now).alias("updated_at"))


def sync_cases(cases: DataFrame, clean: DataFrame, now) -> DataFrame:
    """Add cleaned complaints that are not yet cases; existing rows are kept
    as they are. New ids continue above the highest id in complaint order."""
    known = cases.select(F.col("complaint_no").alias("complaint_id")).filter(F.col("complaint_id").isNotNull())
    missing = clean.filter(F.col("complaint_id").isNotNull()).join(known, "complaint_id", "left_anti")
    numbered = dense_sequence(missing, [F.col("complaint_id").asc()], highest_id(cases))
    return cases.select(*CASE_COLUMNS).unionByName(project_cases(numbered, "id", now))


def update_request_outcomes(cases: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """What happened to each update and delete request of a batch."""
    ids = cases.select("id", F.lit(True).alias("_exists"))
    deleted = deletes.select("id").distinct().withColumn("_deleted", F.lit(True))
    checked = with_violations(updates)
    valid = checked.filter(F.size("violations") == 0)
    top_seq = valid.groupBy("id").agg(F.max("seq").alias("_top"))
    upd = (checked.join(ids, "id", "left").join(deleted, "id", "left").join(top_seq, "id", "left")
           .select(F.lit("update").alias("kind"), F.col("seq").alias("request"), "id",
                   F.when(F.size("violations") > 0, "rejected")
                   .when(F.col("_exists").isNull(), "unknown_id")
                   .when(F.col("_deleted").isNotNull(), "deleted")
                   .when(F.col("seq") < F.col("_top"), "superseded")
                   .otherwise("applied").alias("outcome")))
    order = [F.col("requested_at").asc_nulls_last(), F.col("id").asc_nulls_last(),
             F.col("operator").asc_nulls_last()]
    numbered = dense_sequence(deletes.select("id", "requested_at", "operator"), order, 0, id_col="request")
    dele = (numbered.join(ids, "id", "left")
            .select(F.lit("delete").alias("kind"), "request", "id",
                    F.when(F.col("_exists").isNull(), "unknown_id").otherwise("deleted").alias("outcome")))
    return upd.unionByName(dele)
