-- with: edges, profile
SELECT l.s_id, l.t_id, CAST(l.label AS DOUBLE) AS label,
       CAST(coalesce(dt.in_degree, 0) AS INTEGER) AS t_in_degree,
       CAST(coalesce(dt.in_degree, 0) - coalesce(ds.in_degree, 0) AS INTEGER) AS in_degree_diff
FROM labeled_pairs l LEFT JOIN degrees ds ON ds.id = l.s_id LEFT JOIN degrees dt ON dt.id = l.t_id
