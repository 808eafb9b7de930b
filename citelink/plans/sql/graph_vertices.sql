-- with: edges
SELECT DISTINCT id FROM (SELECT s_id AS id FROM edges UNION ALL SELECT t_id AS id FROM edges)
