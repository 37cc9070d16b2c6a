"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

Once every landed file is processed, each streaming job's result equals a
batch query over the same tables; these constants state those queries.
"""

from equimeans.plans.line_sql import INGEST_POINT_LINES_SQL, PARSED_LINES_CTE
from equimeans.plans.point_sql import ASSIGNED_CTE, GROUP_COUNTS_SQL

STREAM_GROUP_COUNTS_SQL = GROUP_COUNTS_SQL

STREAM_ASSIGN_POINTS_SQL = (
    "WITH" + ASSIGNED_CTE + "\nSELECT center_set_id, point_id, loaded_at, cluster, sq_dist FROM assigned"
)

STREAM_GROUP_COSTS_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + "\nSELECT center_set_id, grp, count(*) AS n, avg(sq_dist) AS cost FROM assigned GROUP BY center_set_id, grp"
)

STREAM_FAIR_OBJECTIVE_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """,
costs AS (SELECT center_set_id, grp, avg(sq_dist) AS cost FROM assigned GROUP BY ALL)
SELECT center_set_id, max(cost) AS phi, max(cost) FILTER (WHERE grp IN ('A', 'B')) AS phi_ab
FROM costs GROUP BY center_set_id"""
)

STREAM_INGEST_POINT_LINES_SQL = INGEST_POINT_LINES_SQL

STREAM_VALIDATION_COUNTS_SQL = (
    "WITH" + PARSED_LINES_CTE + "\nSELECT set_id, reason, count(*) AS lines FROM counted GROUP BY set_id, reason"
)
