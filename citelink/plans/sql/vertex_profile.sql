-- with: edges, profile
SELECT id, CAST(in_degree AS INTEGER) AS in_degree, neighbors FROM profile
