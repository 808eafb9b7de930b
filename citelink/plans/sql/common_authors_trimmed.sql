-- with: nodes, pair_attributes
SELECT s_id, t_id, label,
       CAST(CASE WHEN sa IS NULL OR ta IS NULL THEN 0 ELSE coalesce(list_sum(list_transform(list_intersect(sa, ta),
            lambda x: least(len(list_filter(sa, lambda y: y = x)), len(list_filter(ta, lambda y: y = x))))), 0) END AS INTEGER)
         AS common_authors
FROM (
  SELECT s_id, t_id, label,
         list_filter(list_transform(string_split(s_authors, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS sa,
         list_filter(list_transform(string_split(t_authors, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS ta
  FROM attrs
)
