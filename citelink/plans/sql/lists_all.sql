-- Neighbour bags of every vertex, cited or not.
lists AS (SELECT id, neighbors FROM bags)
