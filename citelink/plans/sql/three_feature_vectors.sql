-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
SELECT s_id, t_id, label, [CAST(year_diff AS DOUBLE), CAST(is_same_journal AS DOUBLE), text_similarity] AS features
FROM feature_rows
