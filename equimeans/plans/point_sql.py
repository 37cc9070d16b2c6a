"""Reference SQL (DuckDB dialect) for the stored-point and centre-set jobs.

Each constant states, in plain SQL over the stored tables, what the matching
job returns. The tests run them in DuckDB and compare with the Spark jobs.
Nearest centres are found by brute force over every centre, with ties to the
lowest cluster; squared distances are summed over dimensions in order.
"""

# Valid points: known set, features of the set's dimension, all finite, label present.
VALID_POINTS_CTE = """
valid AS (
  SELECT p.point_id, p.set_id, p.features, p.grp, p.recorded_at, p.loaded_at, s.dim,
         row_number() OVER () AS rid
  FROM points p JOIN point_sets s ON p.set_id = s.set_id
  WHERE p.features IS NOT NULL AND len(p.features) = s.dim
    AND list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x)))
    AND p.grp IS NOT NULL
)"""

# Every valid point scored against every centre of its set, and its nearest centre.
ASSIGNED_CTE = (
    VALID_POINTS_CTE
    + """,
dists AS (
  SELECT c.center_set_id, v.rid, v.point_id, v.set_id, v.grp, v.features, v.dim, v.loaded_at, c.cluster,
         list_reduce(list_transform(range(1, v.dim + 1),
             lambda i: (v.features[i] - c.center[i]) * (v.features[i] - c.center[i])),
             lambda a, b: a + b) AS sq_dist
  FROM valid v JOIN center_sets c ON c.set_id = v.set_id
),
best AS (
  SELECT center_set_id, rid, min({'d': sq_dist, 'c': cluster}) AS m FROM dists GROUP BY ALL
),
assigned AS (
  SELECT d.* FROM dists d JOIN best b
    ON d.center_set_id = b.center_set_id AND d.rid = b.rid AND d.cluster = b.m.c
),
centre_info AS (
  SELECT center_set_id, min(set_id) AS set_id, count(*)::INT AS k FROM center_sets GROUP BY ALL
)"""
)

GROUP_COUNTS_SQL = (
    "WITH"
    + VALID_POINTS_CTE
    + """
SELECT set_id, count(*) AS n, count(*) FILTER (WHERE grp = 'A') AS n_a,
       count(*) FILTER (WHERE grp = 'B') AS n_b
FROM valid GROUP BY set_id"""
)

LABEL_COUNTS_SQL = "WITH" + VALID_POINTS_CTE + "\nSELECT set_id, grp, count(*) AS n FROM valid GROUP BY ALL"

PROJECT_FEATURES_SQL = "WITH" + VALID_POINTS_CTE + "\nSELECT point_id, set_id, features FROM valid"

FILTER_GROUP_SQL = "WITH" + VALID_POINTS_CTE + "\nSELECT point_id, set_id, features, grp FROM valid WHERE grp = 'B'"

PREPARE_POINTS_SQL = (
    "WITH" + VALID_POINTS_CTE + "\nSELECT point_id, set_id, features, grp, recorded_at, loaded_at FROM valid"
)

# First failing check of every stored row.
VALIDATE_POINTS_SQL = """
SELECT p.point_id, p.set_id,
  CASE WHEN s.dim IS NULL THEN 'unknown_set'
       WHEN p.features IS NULL THEN 'null_features'
       WHEN len(p.features) <> s.dim THEN 'wrong_dimension'
       WHEN list_bool_or(list_transform(p.features, lambda x: x IS NULL)) THEN 'null_element'
       WHEN list_bool_or(list_transform(p.features, lambda x: NOT isfinite(x))) THEN 'non_finite'
       WHEN p.grp IS NULL THEN 'null_group'
       ELSE 'valid' END AS reason
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id"""

POINT_SET_SUMMARY_SQL = """
WITH checked AS (
  SELECT p.set_id, p.point_id, p.grp,
    coalesce(s.dim IS NOT NULL AND p.features IS NOT NULL AND len(p.features) = s.dim
      AND list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x)))
      AND p.grp IS NOT NULL, false) AS ok
  FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id
)
SELECT set_id, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS valid_rows,
  count(*) FILTER (WHERE ok AND grp = 'A') AS n_a, count(*) FILTER (WHERE ok AND grp = 'B') AS n_b,
  count(*) FILTER (WHERE ok AND grp NOT IN ('A', 'B')) AS n_other,
  count(*) FILTER (WHERE NOT ok) AS invalid_rows, count(DISTINCT point_id) AS distinct_ids
FROM checked GROUP BY set_id"""

ASSIGN_NEAREST_SQL = "WITH" + ASSIGNED_CTE + "\nSELECT center_set_id, point_id, cluster, sq_dist FROM assigned"

GROUP_COSTS_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """
SELECT center_set_id, grp, min(set_id) AS set_id, count(*) AS n, avg(sq_dist) AS cost
FROM assigned GROUP BY center_set_id, grp"""
)

FAIR_OBJECTIVE_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """,
costs AS (SELECT center_set_id, grp, avg(sq_dist) AS cost FROM assigned GROUP BY ALL)
SELECT c.center_set_id, i.set_id, i.k, max(cost) AS phi,
       max(cost) FILTER (WHERE grp IN ('A', 'B')) AS phi_ab
FROM costs c JOIN centre_info i USING (center_set_id) GROUP BY ALL"""
)

FAIRNESS_REPORT_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """,
costs AS (SELECT center_set_id, grp, count(*) AS n, avg(sq_dist) AS cost FROM assigned GROUP BY ALL),
wide AS (
  SELECT center_set_id, coalesce(sum(n) FILTER (WHERE grp = 'A'), 0)::BIGINT AS n_a,
         coalesce(sum(n) FILTER (WHERE grp = 'B'), 0)::BIGINT AS n_b,
         max(cost) FILTER (WHERE grp = 'A') AS cost_a, max(cost) FILTER (WHERE grp = 'B') AS cost_b
  FROM costs GROUP BY ALL
)
SELECT w.center_set_id, i.set_id, n_a, n_b, cost_a, cost_b,
  CASE WHEN cost_a IS NULL OR cost_b IS NULL THEN NULL WHEN cost_a > cost_b THEN 'A'
       WHEN cost_b > cost_a THEN 'B' ELSE 'tie' END AS worse_group,
  CASE WHEN cost_a IS NULL OR cost_b IS NULL THEN NULL ELSE abs(cost_a - cost_b) END AS gap
FROM wide w JOIN centre_info i USING (center_set_id)"""
)

# Per centre set, cluster and group (A or B only): counts, sums, means and scatter.
GROUP_STATS_CTE = (
    ASSIGNED_CTE
    + """,
ab AS (SELECT * FROM assigned WHERE grp IN ('A', 'B')),
per_dim AS (
  SELECT center_set_id, cluster, grp, j, sum(features[j]) AS s, avg(features[j]) AS mu
  FROM ab, range(1, dim + 1) AS r(j) GROUP BY ALL
),
vecs AS (
  SELECT center_set_id, cluster, grp, list(s ORDER BY j) AS vec_sum, list(mu ORDER BY j) AS mu
  FROM per_dim GROUP BY ALL
),
group_stats AS (
  SELECT a.center_set_id, a.cluster, a.grp, count(*) AS n, any_value(v.vec_sum) AS vec_sum,
         any_value(v.mu) AS mu,
         sum(list_reduce(list_transform(range(1, a.dim + 1),
             lambda i: (a.features[i] - v.mu[i]) * (a.features[i] - v.mu[i])), lambda x, y: x + y)) AS scatter
  FROM ab a JOIN vecs v USING (center_set_id, cluster, grp) GROUP BY ALL
),
cluster_ab AS (
  SELECT center_set_id, cluster,
    coalesce(max(n) FILTER (WHERE grp = 'A'), 0) AS n_a, coalesce(max(n) FILTER (WHERE grp = 'B'), 0) AS n_b,
    coalesce(any_value(mu) FILTER (WHERE grp = 'A'), any_value(mu) FILTER (WHERE grp = 'B')) AS mu_a,
    coalesce(any_value(mu) FILTER (WHERE grp = 'B'), any_value(mu) FILTER (WHERE grp = 'A')) AS mu_b,
    coalesce(max(scatter) FILTER (WHERE grp = 'A'), 0) AS scatter_a,
    coalesce(max(scatter) FILTER (WHERE grp = 'B'), 0) AS scatter_b
  FROM group_stats GROUP BY ALL
),
weights AS (
  SELECT *, sqrt(list_reduce(list_transform(range(1, len(mu_a) + 1),
              lambda i: (mu_a[i] - mu_b[i]) * (mu_a[i] - mu_b[i])), lambda x, y: x + y)) AS ell,
    sum(n_a) OVER w AS na_total, sum(n_b) OVER w AS nb_total,
    sum(scatter_a) OVER w AS sa_total, sum(scatter_b) OVER w AS sb_total
  FROM cluster_ab WINDOW w AS (PARTITION BY center_set_id)
),
weighted AS (
  SELECT *, CASE WHEN na_total > 0 THEN n_a / na_total ELSE 0 END AS alpha,
    CASE WHEN nb_total > 0 THEN n_b / nb_total ELSE 0 END AS beta,
    CASE WHEN na_total > 0 THEN sa_total / na_total ELSE 0 END AS fixed_a,
    CASE WHEN nb_total > 0 THEN sb_total / nb_total ELSE 0 END AS fixed_b
  FROM weights
)"""
)

CLUSTER_GROUP_SUMS_SQL = "WITH" + GROUP_STATS_CTE + "\nSELECT center_set_id, cluster, grp, n, vec_sum FROM group_stats"

CLUSTER_GROUP_SCATTER_SQL = "WITH" + GROUP_STATS_CTE + "\nSELECT center_set_id, cluster, grp, n, scatter FROM group_stats"

CLUSTER_GROUP_MEANS_SQL = (
    "WITH" + GROUP_STATS_CTE + "\nSELECT center_set_id, cluster, n_a, n_b, mu_a, mu_b, ell FROM weighted"
)

CLUSTER_GROUP_WEIGHTS_SQL = (
    "WITH" + GROUP_STATS_CTE + "\nSELECT center_set_id, cluster, alpha, beta, fixed_a, fixed_b FROM weighted"
)

CLUSTER_FAIRNESS_PROFILE_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """,
per_cluster AS (
  SELECT center_set_id, cluster, count(*) AS n, count(*) FILTER (WHERE grp = 'A') AS n_a,
    count(*) FILTER (WHERE grp = 'B') AS n_b,
    avg(sq_dist) FILTER (WHERE grp = 'A') AS cost_a, avg(sq_dist) FILTER (WHERE grp = 'B') AS cost_b
  FROM assigned GROUP BY ALL
),
full_list AS (
  SELECT c.center_set_id, c.cluster, coalesce(p.n, 0) AS n, coalesce(p.n_a, 0) AS n_a,
         coalesce(p.n_b, 0) AS n_b, p.cost_a, p.cost_b
  FROM center_sets c LEFT JOIN per_cluster p USING (center_set_id, cluster)
)
SELECT center_set_id, cluster, n, n_a, n_b, cost_a, cost_b,
  CASE WHEN sum(n_a) OVER w > 0 THEN n_a / sum(n_a) OVER w END AS share_a,
  CASE WHEN sum(n_b) OVER w > 0 THEN n_b / sum(n_b) OVER w END AS share_b
FROM full_list WINDOW w AS (PARTITION BY center_set_id)"""
)

LLOYD_CENTER_UPDATE_SQL = (
    "WITH"
    + ASSIGNED_CTE
    + """,
per_dim AS (
  SELECT center_set_id, cluster, j, avg(features[j]) AS m FROM assigned, range(1, dim + 1) AS r(j) GROUP BY ALL
),
means AS (SELECT center_set_id, cluster, list(m ORDER BY j) AS mean FROM per_dim GROUP BY ALL)
SELECT c.center_set_id, c.cluster, coalesce(m.mean, c.center) AS center
FROM center_sets c LEFT JOIN means m USING (center_set_id, cluster)"""
)

# The balancing search: ten evaluations of the shared weight, as a recursive query.
SEARCH_CTE = (
    GROUP_STATS_CTE
    + """,
model AS (SELECT DISTINCT center_set_id, fixed_a, fixed_b FROM weighted),
search AS (
  SELECT center_set_id, 0 AS t, 0.5::DOUBLE AS g, NULL::DOUBLE AS g_eval, NULL::DOUBLE AS f_a,
         NULL::DOUBLE AS f_b, false AS stop
  FROM model
  UNION ALL
  SELECT s.center_set_id, s.t + 1,
    CASE WHEN c.f_a > c.f_b THEN s.g + pow(2, -(s.t + 2)) WHEN c.f_a < c.f_b THEN s.g - pow(2, -(s.t + 2)) ELSE s.g END,
    s.g, c.f_a, c.f_b, c.f_a = c.f_b
  FROM search s JOIN LATERAL (
    SELECT any_value(m.fixed_a) + sum(w.alpha * x * x) AS f_a,
           any_value(m.fixed_b) + sum(w.beta * (w.ell - x) * (w.ell - x)) AS f_b
    FROM (SELECT *, (1 - s.g) * beta * ell / (s.g * alpha + (1 - s.g) * beta) AS x
          FROM weighted WHERE center_set_id = s.center_set_id) w
    JOIN model m ON m.center_set_id = w.center_set_id
  ) c ON true
  WHERE s.t < 10 AND NOT s.stop
),
final_search AS (
  SELECT center_set_id, arg_max(g_eval, t) AS gamma, max(t)::INT AS evaluations,
         arg_max(f_a, t) AS f_a, arg_max(f_b, t) AS f_b
  FROM search WHERE t > 0 GROUP BY ALL
)"""
)

FAIR_UPDATE_SEARCH_SQL = (
    "WITH RECURSIVE"
    + SEARCH_CTE
    + """
SELECT f.center_set_id, gamma, evaluations, f_a, f_b, m.fixed_a, m.fixed_b
FROM final_search f JOIN model m USING (center_set_id)"""
)

FAIR_CENTER_UPDATE_SQL = (
    "WITH RECURSIVE"
    + SEARCH_CTE
    + """,
moved AS (
  SELECT w.center_set_id, w.cluster,
    CASE WHEN w.ell <> 0 THEN list_transform(range(1, len(w.mu_a) + 1), lambda i:
           ((w.ell - x) * w.mu_a[i] + x * w.mu_b[i]) / w.ell)
         ELSE w.mu_a END AS center
  FROM (SELECT w.*, (1 - f.gamma) * w.beta * w.ell / (f.gamma * w.alpha + (1 - f.gamma) * w.beta) AS x
        FROM weighted w JOIN final_search f USING (center_set_id)) w
)
SELECT c.center_set_id, c.cluster, coalesce(m.center, c.center) AS center
FROM center_sets c LEFT JOIN moved m USING (center_set_id, cluster)"""
)

VALIDATE_CENTER_SETS_SQL = """
WITH c AS (SELECT c.*, s.dim FROM center_sets c LEFT JOIN point_sets s ON c.set_id = s.set_id),
dups AS (
  SELECT a.center_set_id, count(DISTINCT a.cluster) AS duplicates
  FROM c a JOIN c b ON a.center_set_id = b.center_set_id AND a.center = b.center AND b.cluster < a.cluster
  GROUP BY ALL
)
SELECT c.center_set_id, min(set_id) AS set_id, count(*)::INT AS k,
  bool_and(coalesce(dim IS NOT NULL AND center IS NOT NULL AND len(center) = dim
    AND list_bool_and(list_transform(center, lambda x: x IS NOT NULL AND isfinite(x))), false)) AS dim_ok,
  min(cluster) = 0 AND max(cluster) = count(*) - 1 AND count(DISTINCT cluster) = count(*)
    AND count(cluster) = count(*) AS contiguous,
  coalesce(any_value(d.duplicates), 0)::INT AS duplicates
FROM c LEFT JOIN dups d USING (center_set_id)
GROUP BY c.center_set_id"""

VALIDATE_FIT_REQUESTS_SQL = """
WITH per_id AS (
  SELECT request_id, count(DISTINCT (set_id, center_set_id, k, max_iter, num_partitions, random_state,
                                     requested_by, requested_at)) AS variants,
         any_value(set_id) AS set_id, any_value(center_set_id) AS center_set_id, any_value(k) AS k,
         any_value(max_iter) AS max_iter, any_value(num_partitions) AS num_partitions
  FROM fit_requests GROUP BY request_id
),
cs AS (SELECT center_set_id, min(set_id) AS lo, max(set_id) AS hi, count(*) AS size FROM center_sets GROUP BY ALL)
SELECT p.request_id,
  CASE WHEN variants > 1 THEN 'conflicting_rows'
       WHEN p.set_id NOT IN (SELECT set_id FROM point_sets) THEN 'unknown_set'
       WHEN k < 1 OR max_iter < 0 OR num_partitions < 1 THEN 'invalid_parameters'
       WHEN p.center_set_id IS NOT NULL AND cs.center_set_id IS NULL THEN 'unknown_center_set'
       WHEN p.center_set_id IS NOT NULL AND (cs.lo <> p.set_id OR cs.hi <> p.set_id OR cs.size <> k)
         THEN 'center_set_mismatch'
       ELSE 'ok' END AS status
FROM per_id p LEFT JOIN cs ON p.center_set_id = cs.center_set_id"""
