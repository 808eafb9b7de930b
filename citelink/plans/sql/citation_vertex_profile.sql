-- with:
WITH e AS (SELECT citing_id AS s_id, cited_id AS t_id FROM citations),
b AS (
  SELECT id, list(nbr ORDER BY nbr) AS neighbors
  FROM (SELECT s_id AS id, t_id AS nbr FROM e UNION ALL SELECT t_id AS id, s_id AS nbr FROM e)
  GROUP BY id
),
d AS (SELECT t_id AS id, count(*) AS in_degree FROM e GROUP BY t_id)
SELECT d.id, CAST(d.in_degree AS BIGINT) AS in_degree, b.neighbors FROM d JOIN b ON b.id = d.id
