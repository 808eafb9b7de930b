-- Candidates labelled from the citation feed, one row per matching feed row.
rows AS (
  SELECT c.s_id, c.t_id, CASE WHEN t.citing_id IS NULL THEN 0.0 ELSE 1.0 END AS label
  FROM candidate_pairs c LEFT JOIN citations t ON t.citing_id = c.s_id AND t.cited_id = c.t_id
)
