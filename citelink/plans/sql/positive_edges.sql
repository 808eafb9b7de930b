-- with:
SELECT s_id, t_id FROM labeled_pairs WHERE label = 1
