-- with: edges, profile, lists_set
-- Distinct neighbour counts over the whole training graph, the neighbour sets
-- of each training row's endpoints, and the shared neighbours of each row.
, degree AS (
  SELECT id, count(DISTINCT nbr) AS d
  FROM (SELECT s_id AS id, t_id AS nbr FROM edges UNION ALL SELECT t_id AS id, s_id AS nbr FROM edges)
  GROUP BY id
),
rows_sets AS (
  SELECT row_number() OVER () AS rid, l.s_id, l.t_id, CAST(l.label AS DOUBLE) AS label, a.neighbors AS sn, b.neighbors AS tn
  FROM labeled_pairs l LEFT JOIN lists a ON a.id = l.s_id LEFT JOIN lists b ON b.id = l.t_id
),
shared AS (
  SELECT rid, unnest(list_intersect(sn, tn)) AS z FROM rows_sets WHERE sn IS NOT NULL AND tn IS NOT NULL
),
scores AS (
  SELECT rid, sum(CASE WHEN d >= 2 THEN 1.0 / ln(d) ELSE 0.0 END) AS score
  FROM shared JOIN degree ON degree.id = shared.z GROUP BY rid
)
SELECT s_id, t_id, label, CAST(coalesce(score, 0.0) AS DOUBLE) AS adamic_adar
FROM rows_sets LEFT JOIN scores USING (rid)
