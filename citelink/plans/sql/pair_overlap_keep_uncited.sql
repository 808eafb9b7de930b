-- with: edges, profile, lists_all, overlap
SELECT s_id, t_id, label, common_neighbors, jaccard FROM overlap_rows
