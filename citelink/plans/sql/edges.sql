-- Training graph edges: label-1 training rows, repeats included.
edges AS (SELECT s_id, t_id FROM labeled_pairs WHERE label = 1)
