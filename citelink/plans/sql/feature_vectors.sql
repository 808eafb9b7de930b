-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
SELECT s_id, t_id, label, [CAST(year_diff AS DOUBLE), CAST(common_authors AS DOUBLE), CAST(is_self_citation AS DOUBLE),
  CAST(is_same_journal AS DOUBLE), text_similarity, CAST(t_in_degree AS DOUBLE), CAST(in_degree_diff AS DOUBLE),
  CAST(common_neighbors AS DOUBLE), jaccard] AS features
FROM feature_rows
