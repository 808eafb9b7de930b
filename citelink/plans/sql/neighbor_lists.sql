-- with: edges, profile
SELECT id, neighbors FROM bags
