-- with:
-- All pairs of papers cited by the same paper, ranked by the share of citers they have in common.
WITH edges AS (SELECT DISTINCT citing_id, cited_id FROM citations),
sizes AS (SELECT cited_id, count(*) AS citers FROM edges GROUP BY cited_id),
pairs AS (
  SELECT a.cited_id AS paper_id, b.cited_id AS related_id, count(*) AS together
  FROM edges a JOIN edges b ON a.citing_id = b.citing_id AND a.cited_id <> b.cited_id
  GROUP BY a.cited_id, b.cited_id
),
scored AS (
  SELECT paper_id, related_id, together, together / (s.citers + o.citers - together) AS similarity
  FROM pairs JOIN sizes s ON s.cited_id = paper_id JOIN sizes o ON o.cited_id = related_id
)
SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
       related_id, together, similarity
FROM scored
QUALIFY rank <= 10
