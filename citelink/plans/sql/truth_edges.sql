-- with:
SELECT citing_id AS s_id, cited_id AS t_id, CAST(1.0 AS DOUBLE) AS label FROM citations
