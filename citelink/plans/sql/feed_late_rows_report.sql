-- with:
-- Feed rows banded by their delay behind the first recording of their edge.
WITH timed AS (
  SELECT citing_id, cited_id,
         epoch_us(recorded_at) - epoch_us(min(recorded_at) OVER (PARTITION BY citing_id, cited_id)) AS delay_us
  FROM citations
),
banded AS (
  SELECT citing_id, cited_id, delay_us,
         CASE WHEN delay_us IS NULL THEN 6
              WHEN delay_us = 0 THEN 0
              WHEN delay_us < 1 * 86400000000 THEN 1
              WHEN delay_us < 7 * 86400000000 THEN 2
              WHEN delay_us < 30 * 86400000000 THEN 3
              WHEN delay_us < 365 * 86400000000 THEN 4
              ELSE 5 END AS band_order
  FROM timed
),
counts AS (
  SELECT band_order, count(*) AS n, count(DISTINCT (citing_id, cited_id)) AS e, max(delay_us / 86400000000.0) AS d
  FROM banded GROUP BY band_order
),
bands(band_order, delay_band) AS (
  VALUES (0, 'first'), (1, 'within_day'), (2, 'within_week'), (3, 'within_month'),
         (4, 'within_year'), (5, 'later'), (6, 'unknown')
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.delay_band,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows, CAST(coalesce(c.e, 0) AS BIGINT) AS edges,
       CAST(c.d AS DOUBLE) AS max_delay_days
FROM bands b LEFT JOIN counts c ON c.band_order = b.band_order
