-- The training rows with the label as a double.
rows AS (SELECT s_id, t_id, CAST(label AS DOUBLE) AS label FROM labeled_pairs)
