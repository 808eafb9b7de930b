-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
-- Correlation of each training feature with the label; NaN (undefined) is reported as NULL.
SELECT CAST(feature_order AS INTEGER) AS feature_order, feature,
       CASE WHEN isnan(c) THEN NULL ELSE c END AS correlation, CAST(n AS BIGINT) AS rows
FROM (
  SELECT 0 AS feature_order, 'year_diff' AS feature, corr(CAST(year_diff AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 1 AS feature_order, 'common_authors' AS feature, corr(CAST(common_authors AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 2 AS feature_order, 'is_self_citation' AS feature, corr(CAST(is_self_citation AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 3 AS feature_order, 'is_same_journal' AS feature, corr(CAST(is_same_journal AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 4 AS feature_order, 'text_similarity' AS feature, corr(CAST(text_similarity AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 5 AS feature_order, 't_in_degree' AS feature, corr(CAST(t_in_degree AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 6 AS feature_order, 'in_degree_diff' AS feature, corr(CAST(in_degree_diff AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 7 AS feature_order, 'common_neighbors' AS feature, corr(CAST(common_neighbors AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
  UNION ALL
  SELECT 8 AS feature_order, 'jaccard' AS feature, corr(CAST(jaccard AS DOUBLE), label) AS c, count(*) AS n FROM feature_rows
) t
