-- with:
SELECT cited_id, CAST(count(DISTINCT citing_id) AS BIGINT) AS citers, max(recorded_at) AS last_recorded_at
FROM citations GROUP BY cited_id
