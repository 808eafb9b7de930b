-- Neighbour sets of cited vertices only.
lists AS (SELECT id, list_sort(list_distinct(neighbors)) AS neighbors FROM profile)
