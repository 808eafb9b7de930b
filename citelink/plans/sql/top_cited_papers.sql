-- with: nodes
SELECT CAST(top.rnk AS INTEGER) AS rank, top.cited_id, top.citers, n.title
FROM (
  SELECT cited_id, citers, row_number() OVER (ORDER BY citers DESC, cited_id) AS rnk
  FROM (SELECT cited_id, CAST(count(DISTINCT citing_id) AS BIGINT) AS citers FROM citations GROUP BY cited_id)
  QUALIFY rnk <= 100
) top LEFT JOIN nodes n ON n.paper_id = top.cited_id
