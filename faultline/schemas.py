"""Declared schemas and the fixed values the data model relies on."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight text columns of a complaint record, in file order.
RECORD_COLUMNS = [
    "complaint_id", "brand", "series", "model", "description",
    "problem_category", "problem_type", "complaint_date",
]

# Columns that must be present (not NULL, not empty) for a record to be kept.
REQUIRED_COLUMNS = ["brand", "problem_category", "complaint_date"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS])

# The case table, in its stored column order.
CASE_COLUMNS = [
    "id", "complaint_no", "brand", "series", "model", "description",
    "problem_category", "problem_type", "complaint_date", "status", "remark",
    "created_by", "created_at", "updated_at",
]

CASE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("complaint_no", T.StringType(), True),
    T.StructField("brand", T.StringType(), False),
    T.StructField("series", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("problem_category", T.StringType(), True),
    T.StructField("problem_type", T.StringType(), True),
    T.StructField("complaint_date", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("remark", T.StringType(), True),
    T.StructField("created_by", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

# The nine fields an edit request replaces.
EDITABLE_COLUMNS = [
    "brand", "series", "model", "description", "problem_category",
    "problem_type", "complaint_date", "status", "remark",
]

# Case status values offered by the case form: pending and resolved.
STATUS_PENDING = "待处理"
STATUS_RESOLVED = "已处理"

# Operator name recorded for cases created without one.
DEFAULT_OPERATOR = "system"

# Column length limits of the case table, in code points.
CASE_LENGTH_LIMITS = [
    ("brand_too_long", "brand", 100),
    ("series_too_long", "series", 200),
    ("model_too_long", "model", 200),
    ("category_too_long", "problem_category", 100),
    ("type_too_long", "problem_type", 200),
    ("status_too_long", "status", 20),
]

# Names of the six rollups as served to the dashboard database.
ROLLUP_TABLES = [
    ("brand_profile", "brand_analysis"),
    ("series_counts", "series_analysis"),
    ("category_counts", "problem_category_analysis"),
    ("type_counts", "problem_type_analysis"),
    ("brand_category_counts", "brand_problem_cross"),
    ("daily_trend", "daily_trend"),
]
