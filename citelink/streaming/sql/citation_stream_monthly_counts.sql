-- with:
SELECT date_trunc('month', first_recorded_at)::TIMESTAMP AS month_start, CAST(count(*) AS BIGINT) AS new_edges
FROM (SELECT citing_id, cited_id, min(recorded_at) AS first_recorded_at FROM citations GROUP BY citing_id, cited_id)
GROUP BY 1
