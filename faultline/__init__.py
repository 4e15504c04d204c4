"""faultline: complaint analytics on Spark.

Cleans raw vehicle-complaint records, rolls them up by brand, series,
problem and day, shapes the rollups into rankings, charts, matrices and
text reports, and maintains a case table through batched or streamed
insert, update and delete requests. Every operator is a DataFrame-to-
DataFrame function built from Spark's own expressions, so Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
