"""What edits did to cases over time, and what they say about the complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.dates import parse_day
from faultline.operators.maintenance import valid_only
from faultline.schemas import EDITABLE_COLUMNS, RECORD_COLUMNS, STATUS_PENDING, STATUS_RESOLVED


def case_versions(cases: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every version that each case went through, and from when to when it held.

    The first version is the stored one. Valid edits follow in order of seq, each
    replacing all nine fields; one that changes nothing, or that was submitted after
    the case was deleted, adds no version. The last version ends with the deletion.
    Since an edit replaces everything, it changes something just when it differs
    from the edit before it, so one ordered pass over a case's edits suffices.
    """
    gone = deletes.groupBy("id").agg(F.min("requested_at").alias("deleted_at"))
    known = cases.select("id").join(gone, "id", "left")
    day, status, remark = parse_day("complaint_date"), F.coalesce("status", F.lit(STATUS_PENDING)), F.coalesce("remark", F.lit(""))
    edits = (valid_only(updates).withColumn("complaint_date", day).withColumn("status", status).withColumn("remark", remark)
             .select("id", "seq", *EDITABLE_COLUMNS, F.col("submitted_at").alias("valid_from")))
    first = cases.select("id", F.lit(None).cast("bigint").alias("seq"), *EDITABLE_COLUMNS, F.col("updated_at").alias("valid_from"))
    states = (first.unionByName(edits).join(known, "id")
              .filter("seq is null or deleted_at is null or valid_from <= deleted_at"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq"))
    fields = F.struct(*EDITABLE_COLUMNS)
    changes = states.withColumn("before", F.lag(fields).over(order)).filter(F.col("seq").isNull() | ~fields.eqNullSafe(F.col("before")))
    return changes.select("id", F.row_number().over(order).cast("bigint").alias("version"), "seq", *EDITABLE_COLUMNS, "valid_from",
                          F.coalesce(F.lead("valid_from").over(order), F.when(F.lead("id").over(order).isNull(), F.col("deleted_at"))).alias("valid_to"))


def correct_complaints(clean: DataFrame, cases: DataFrame) -> DataFrame:
    """Cleaned complaints with the values that agents corrected in their cases, and
    the correcting case.

    A case counts once it was edited, for the complaint whose id it carries; of
    several, the one changed last, then the highest id. A field that the case leaves
    NULL or empty keeps the complaint's value, so no required field gets lost.
    """
    fields = [c for c in RECORD_COLUMNS if c != "complaint_id"]
    edited = (cases.filter("complaint_no is not null and updated_at > created_at")
              .withColumn("complaint_date", F.date_format("complaint_date", "yyyy-MM-dd"))
              .groupBy("complaint_no").agg(F.max_by(F.struct("id", *fields), F.struct("updated_at", "id")).alias("case")))
    corrected = lambda c: F.coalesce(F.nullif(F.col("case").getField(c), F.lit("")), F.col(c)).alias(c)
    return (clean.join(edited, F.col("complaint_id") == F.col("complaint_no"), "left")
            .select("complaint_id", *map(corrected, fields), F.col("case.id").alias("case_id")))


def track_complaints(records: DataFrame, clean: DataFrame, cases: DataFrame, updates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Where each complaint stands: stage, first landing, its case, the number of
    valid edits and the case's status after them.

    Complaints come from the raw records and from cases that carry a number; of
    several cases with one number, the lowest counts. The stage is deleted, resolved,
    pending or other for a complaint with a case, else no_case if cleaning keeps it
    and rejected if not. Every side is reduced to one row per complaint or case
    before it is joined.
    """
    landed = records.filter("complaint_id is not null").groupBy("complaint_id").agg(F.min("ingested_at").alias("landed_at"))
    case = (cases.filter("complaint_no is not null").groupBy(F.col("complaint_no").alias("complaint_id"))
            .agg(F.min(F.struct("id", "created_at", "status")).alias("case"))
            .select("complaint_id", F.col("case.id").alias("case_id"), F.col("case.created_at").alias("opened_at"),
                    F.col("case.status").alias("first_status")))
    sent = F.struct("seq", F.coalesce("status", F.lit(STATUS_PENDING)).alias("status"))
    edits = valid_only(updates).groupBy("id").agg(F.count_distinct("seq").alias("edits"), F.max(sent)["status"].alias("last_status"))
    kept = clean.select("complaint_id", F.lit(True).alias("kept")).filter("complaint_id is not null")
    known = (landed.join(case, "complaint_id", "full").join(kept, "complaint_id", "left")
             .join(edits, F.col("case_id") == F.col("id"), "left").drop("id")
             .join(deletes.select(F.col("id").alias("deleted_id")).distinct(), F.col("case_id") == F.col("deleted_id"), "left"))
    status = F.when(F.col("edits").isNull(), F.col("first_status")).otherwise(F.col("last_status"))
    stage = (F.when(F.col("deleted_id").isNotNull(), "deleted")
             .when(status == STATUS_RESOLVED, "resolved").when(status == STATUS_PENDING, "pending")
             .when(F.col("case_id").isNotNull(), "other").when(F.col("kept"), "no_case").otherwise("rejected"))
    return known.select("complaint_id", stage.alias("stage"), "landed_at", "case_id", "opened_at",
                        F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"), status.alias("status"))
