-- with: nodes
-- Journals and years with papers of the two years before, and the citations these got in that year.
SELECT p.journal, y.year, CAST(count(DISTINCT p.paper_id) AS BIGINT) AS papers, CAST(count(c.citing_id) AS BIGINT) AS citations,
       count(c.citing_id) / count(DISTINCT p.paper_id) AS impact
FROM nodes p
JOIN (SELECT DISTINCT year FROM nodes WHERE year IS NOT NULL) y ON p.year IN (y.year - 1, y.year - 2)
LEFT JOIN (
  SELECT DISTINCT c.citing_id, c.cited_id, n.year FROM citations c JOIN nodes n ON n.paper_id = c.citing_id
) c ON c.cited_id = p.paper_id AND c.year = y.year
WHERE p.journal IS NOT NULL
GROUP BY p.journal, y.year
