-- with:
-- For every citation, degrees and neighbours counted anew over all earlier citations.
WITH edges AS (SELECT citing_id AS s, cited_id AS t, min(recorded_at) AS recorded FROM citations GROUP BY citing_id, cited_id),
links AS (SELECT s AS id, t AS nbr, recorded, 0 AS incoming FROM edges UNION ALL SELECT t, s, recorded, 1 FROM edges),
s_bag AS (SELECT e.s, e.t, l.nbr, count(*) AS n, sum(incoming) AS incoming FROM edges e JOIN links l ON l.id = e.s AND l.recorded < e.recorded GROUP BY ALL),
t_bag AS (SELECT e.s, e.t, l.nbr, count(*) AS n, sum(incoming) AS incoming FROM edges e JOIN links l ON l.id = e.t AND l.recorded < e.recorded GROUP BY ALL),
bags AS (
  SELECT s, t, coalesce(sum(a.incoming), 0) AS s_in, coalesce(sum(b.incoming), 0) AS t_in,
         coalesce(sum(least(a.n, b.n)) FILTER (a.n IS NOT NULL AND b.n IS NOT NULL), 0) AS common, count(*) AS either
  FROM s_bag a FULL JOIN t_bag b USING (s, t, nbr) GROUP BY s, t
)
SELECT e.s AS s_id, e.t AS t_id, e.recorded AS first_recorded_at, CAST(coalesce(t_in, 0) AS INTEGER) AS t_in_degree,
       CAST(coalesce(t_in - s_in, 0) AS INTEGER) AS in_degree_diff, CAST(coalesce(common, 0) AS INTEGER) AS common_neighbors,
       coalesce(common / either, 0.0) AS jaccard
FROM edges e LEFT JOIN bags USING (s, t)
