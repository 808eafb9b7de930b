-- with: nodes
-- Papers, citations and h-index of each author name, from one row per author and paper.
SELECT author, CAST(count(*) AS BIGINT) AS papers, CAST(sum(citers) AS BIGINT) AS citations,
       CAST(count(*) FILTER (citers >= place) AS INTEGER) AS h_index
FROM (
  SELECT author, citers, row_number() OVER (PARTITION BY author ORDER BY citers DESC) AS place
  FROM (
    SELECT DISTINCT n.paper_id, regexp_replace(a.name, '^\s+|\s+$', '', 'g') AS author, coalesce(c.citers, 0) AS citers
    FROM nodes n CROSS JOIN unnest(string_split(n.authors, ',')) AS a(name)
    LEFT JOIN (SELECT cited_id, count(DISTINCT citing_id) AS citers FROM citations GROUP BY cited_id) c ON c.cited_id = n.paper_id
  )
  WHERE author <> ''
)
GROUP BY author
