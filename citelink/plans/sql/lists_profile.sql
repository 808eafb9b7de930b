-- Neighbour bags of cited vertices only.
lists AS (SELECT id, neighbors FROM profile)
