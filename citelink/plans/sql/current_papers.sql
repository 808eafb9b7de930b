-- with: nodes
SELECT paper_id, year, title, authors, journal, abstract, revised_at FROM nodes
