-- with: edges, profile, lists_profile, overlap
SELECT s_id, t_id, label, common_neighbors FROM overlap_rows
