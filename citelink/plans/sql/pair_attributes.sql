-- Training rows with both endpoints in the node table, and their attributes.
lp AS (SELECT s_id, t_id, CAST(label AS DOUBLE) AS label FROM labeled_pairs),
attrs AS (
  SELECT lp.s_id, lp.t_id, lp.label,
         s.year AS s_year, t.year AS t_year, s.authors AS s_authors, t.authors AS t_authors,
         s.journal AS s_journal, t.journal AS t_journal
  FROM lp JOIN nodes s ON s.paper_id = lp.s_id JOIN nodes t ON t.paper_id = lp.t_id
)
