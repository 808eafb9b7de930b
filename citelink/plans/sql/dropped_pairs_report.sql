-- with: nodes
, sets AS (
  SELECT 'training' AS pair_set, s_id, t_id FROM labeled_pairs
  UNION ALL
  SELECT 'candidate' AS pair_set, c.s_id, c.t_id
  FROM candidate_pairs c LEFT JOIN citations t ON t.citing_id = c.s_id AND t.cited_id = c.t_id
),
reasons AS (
  SELECT r.pair_set,
         CASE WHEN s.paper_id IS NULL OR t.paper_id IS NULL THEN 'unknown_endpoint'
              WHEN s.year IS NULL OR t.year IS NULL THEN 'null_year'
              WHEN s.year <= t.year THEN 'not_older_target' ELSE 'kept' END AS reason
  FROM sets r LEFT JOIN nodes s ON s.paper_id = r.s_id LEFT JOIN nodes t ON t.paper_id = r.t_id
),
grid AS (
  SELECT * FROM (VALUES ('training'), ('candidate')) a(pair_set),
                (VALUES ('unknown_endpoint'), ('null_year'), ('not_older_target'), ('kept')) b(reason)
)
SELECT g.pair_set, g.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM grid g LEFT JOIN reasons r ON r.pair_set = g.pair_set AND r.reason = g.reason
GROUP BY g.pair_set, g.reason
