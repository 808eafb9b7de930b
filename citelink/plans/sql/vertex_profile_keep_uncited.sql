-- with: edges, profile
SELECT b.id, CAST(coalesce(d.in_degree, 0) AS INTEGER) AS in_degree, b.neighbors
FROM bags b LEFT JOIN degrees d ON d.id = b.id
