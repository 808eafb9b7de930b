-- with:
SELECT s_id, t_id, CAST(label AS DOUBLE) AS label FROM labeled_pairs
