-- with: nodes, edges, profile, tokens, token_buckets, weights, candidate_rows, pair_features
SELECT s_id, t_id, label, common_neighbors, jaccard FROM feature_rows
