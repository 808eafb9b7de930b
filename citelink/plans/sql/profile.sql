-- Neighbour bags of every vertex of "edges", and the profile of cited vertices.
bags AS (
  SELECT id, list(nbr ORDER BY nbr) AS neighbors
  FROM (SELECT s_id AS id, t_id AS nbr FROM edges UNION ALL SELECT t_id AS id, s_id AS nbr FROM edges)
  GROUP BY id
),
degrees AS (SELECT t_id AS id, count(*) AS in_degree FROM edges GROUP BY t_id),
profile AS (SELECT d.id, d.in_degree, b.neighbors FROM degrees d JOIN bags b ON b.id = d.id)
