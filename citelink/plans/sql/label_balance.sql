-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
, cand_rows AS (
  SELECT c.s_id, c.t_id, CASE WHEN t.citing_id IS NULL THEN 0.0 ELSE 1.0 END AS label
  FROM candidate_pairs c LEFT JOIN citations t ON t.citing_id = c.s_id AND t.cited_id = c.t_id
),
cand_kept AS (
  SELECT r.label FROM cand_rows r JOIN nodes s ON s.paper_id = r.s_id JOIN nodes t ON t.paper_id = r.t_id WHERE s.year > t.year
),
counts AS (
  SELECT 'training' AS pair_set, label, count(*) AS n FROM feature_rows GROUP BY label
  UNION ALL SELECT 'candidate' AS pair_set, label, count(*) AS n FROM cand_kept GROUP BY label
)
SELECT pair_set, label, CAST(n AS BIGINT) AS rows, n / sum(n) OVER (PARTITION BY pair_set) AS share FROM counts
