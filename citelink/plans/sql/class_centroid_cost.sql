-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
, pts AS (
  SELECT label, [CAST(year_diff AS DOUBLE), CAST(common_authors AS DOUBLE), CAST(is_self_citation AS DOUBLE),
    CAST(is_same_journal AS DOUBLE), text_similarity, CAST(t_in_degree AS DOUBLE), CAST(in_degree_diff AS DOUBLE),
    CAST(common_neighbors AS DOUBLE), jaccard] AS f
  FROM feature_rows
),
idx AS (SELECT unnest(range(1, 10)) AS i),
centres AS (
  SELECT label, list(m ORDER BY i) AS c FROM (
    SELECT p.label, i.i, avg(p.f[i.i]) AS m FROM pts p, idx i GROUP BY p.label, i.i
  ) GROUP BY label
),
dists AS (
  SELECT (SELECT list_sum(list_transform(range(1, 10), lambda k: (p.f[k] - c.c[k]) * (p.f[k] - c.c[k]))) FROM centres c WHERE c.label = 1.0) AS d1,
         (SELECT list_sum(list_transform(range(1, 10), lambda k: (p.f[k] - c.c[k]) * (p.f[k] - c.c[k]))) FROM centres c WHERE c.label = 0.0) AS d0
  FROM pts p
)
SELECT coalesce(sum(least(coalesce(d1, d0), coalesce(d0, d1))), 0.0) AS cost,
       CAST(count(*) FILTER (WHERE d1 IS NOT NULL AND (d0 IS NULL OR d1 < d0)) AS BIGINT) AS near_positive,
       CAST(count(*) AS BIGINT) AS points
FROM dists
