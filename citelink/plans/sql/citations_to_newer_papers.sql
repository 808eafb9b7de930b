-- with: nodes
SELECT * FROM (
  SELECT e.citing_id, e.cited_id, s.year AS citing_year, t.year AS cited_year,
         CASE WHEN s.paper_id IS NULL OR t.paper_id IS NULL THEN 'unknown_paper'
              WHEN s.year IS NULL OR t.year IS NULL THEN 'null_year'
              WHEN s.year = t.year THEN 'same_year'
              WHEN t.year > s.year THEN 'newer_target' END AS issue
  FROM (SELECT DISTINCT citing_id, cited_id FROM citations) e
  LEFT JOIN nodes s ON s.paper_id = e.citing_id
  LEFT JOIN nodes t ON t.paper_id = e.cited_id
) WHERE issue IS NOT NULL
