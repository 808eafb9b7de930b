-- with: nodes, edges, profile, tokens, token_buckets, weights, candidate_rows, pair_features
, preds AS (SELECT label, CASE WHEN common_neighbors >= 1 THEN 1.0 ELSE 0.0 END AS prediction FROM feature_rows),
classes AS (
  SELECT c.label AS c, count(*) AS labelled,
         (SELECT count(*) FROM preds p WHERE p.prediction = c.label) AS predicted,
         count(*) FILTER (WHERE c.prediction = c.label) AS tp
  FROM preds c GROUP BY c.label
),
scored AS (
  SELECT labelled,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS p, tp / labelled AS r
  FROM classes
)
SELECT sum(labelled * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) / sum(labelled) AS f1,
       CAST(sum(labelled) AS BIGINT) AS rows
FROM scored
