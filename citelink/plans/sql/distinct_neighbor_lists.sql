-- with: edges, profile
SELECT id, list_sort(list_distinct(neighbors)) AS neighbors FROM bags
