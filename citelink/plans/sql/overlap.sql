-- Bag overlap and Jaccard of the neighbour lists in "lists"(id, neighbors) for
-- every training row; 0 when either list is missing.
ov AS (
  SELECT l.s_id, l.t_id, CAST(l.label AS DOUBLE) AS label, a.neighbors AS sn, b.neighbors AS tn
  FROM labeled_pairs l LEFT JOIN lists a ON a.id = l.s_id LEFT JOIN lists b ON b.id = l.t_id
),
ov_counts AS (
  SELECT s_id, t_id, label, sn, tn,
         CAST(CASE WHEN sn IS NULL OR tn IS NULL THEN 0 ELSE coalesce(list_sum(list_transform(list_intersect(sn, tn),
              lambda x: least(len(list_filter(sn, lambda y: y = x)), len(list_filter(tn, lambda y: y = x))))), 0) END AS INTEGER)
           AS common_neighbors
  FROM ov
),
overlap_rows AS (
  SELECT s_id, t_id, label, common_neighbors,
         CASE WHEN sn IS NULL OR tn IS NULL THEN 0.0 ELSE common_neighbors / len(list_distinct(list_concat(sn, tn))) END AS jaccard
  FROM ov_counts
)
