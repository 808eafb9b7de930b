-- The node table: the latest version of each paper.
nodes AS (
  SELECT paper_id, year, title, authors, journal, abstract, revised_at
  FROM papers
  QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY revised_at DESC) = 1
)
