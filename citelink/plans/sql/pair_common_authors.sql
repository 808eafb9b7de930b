-- with: nodes, pair_attributes
SELECT s_id, t_id, label,
       CAST(CASE WHEN sa IS NULL OR ta IS NULL THEN 0 ELSE coalesce(list_sum(list_transform(list_intersect(sa, ta),
            lambda x: least(len(list_filter(sa, lambda y: y = x)), len(list_filter(ta, lambda y: y = x))))), 0) END AS INTEGER)
         AS common_authors
FROM (
  SELECT s_id, t_id, label,
         CASE WHEN s_authors IS NULL THEN NULL
              WHEN regexp_replace(s_authors, ',+$', '') = '' AND s_authors <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s_authors, ',+$', ''), ',') END AS sa,
         CASE WHEN t_authors IS NULL THEN NULL
              WHEN regexp_replace(t_authors, ',+$', '') = '' AND t_authors <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(t_authors, ',+$', ''), ',') END AS ta
  FROM attrs
)
