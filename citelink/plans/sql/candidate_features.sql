-- with: nodes, edges, profile, tokens, token_buckets, weights, candidate_rows, pair_features
SELECT s_id, t_id, label, year_diff, common_authors, is_self_citation, is_same_journal, text_similarity, t_in_degree, in_degree_diff, common_neighbors, jaccard FROM feature_rows
