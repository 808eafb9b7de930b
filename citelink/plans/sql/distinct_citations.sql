-- with:
SELECT citing_id, cited_id, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       CAST(count(*) AS BIGINT) AS deliveries
FROM citations GROUP BY citing_id, cited_id
