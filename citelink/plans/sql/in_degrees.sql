-- with: edges
SELECT t_id AS id, CAST(count(*) AS INTEGER) AS in_degree FROM edges GROUP BY t_id
