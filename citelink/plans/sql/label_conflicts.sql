-- with:
SELECT s_id, t_id, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negative,
       count(*) FILTER (WHERE label = 1) >= 1 AND count(*) FILTER (WHERE label = 0) >= 1 AS conflicting
FROM labeled_pairs GROUP BY s_id, t_id HAVING count(*) > 1
