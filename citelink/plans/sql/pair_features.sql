-- The nine features of every row of "rows"(s_id, t_id, label) with both
-- endpoints known and s_year > t_year, against the graph in "profile".
ra AS (
  SELECT r.s_id, r.t_id, r.label, s.year AS s_year, t.year AS t_year,
         CASE WHEN s.authors IS NULL THEN NULL
              WHEN regexp_replace(s.authors, ',+$', '') = '' AND s.authors <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s.authors, ',+$', ''), ',') END AS sa,
         CASE WHEN t.authors IS NULL THEN NULL
              WHEN regexp_replace(t.authors, ',+$', '') = '' AND t.authors <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(t.authors, ',+$', ''), ',') END AS ta,
         s.journal AS s_journal, t.journal AS t_journal
  FROM rows r JOIN nodes s ON s.paper_id = r.s_id JOIN nodes t ON t.paper_id = r.t_id
  WHERE s.year > t.year
),
dots AS (
  SELECT p.s_id, p.t_id, sum(ws.weight * wt.weight) AS dot
  FROM (SELECT DISTINCT s_id, t_id FROM ra) p
  JOIN weights ws ON ws.paper_id = p.s_id
  JOIN weights wt ON wt.paper_id = p.t_id AND wt.bucket = ws.bucket
  GROUP BY p.s_id, p.t_id
),
featured AS (
  SELECT ra.s_id, ra.t_id, ra.label,
         CAST(ra.t_year - ra.s_year AS INTEGER) AS year_diff,
         CAST(CASE WHEN ra.sa IS NULL OR ra.ta IS NULL THEN 0 ELSE coalesce(list_sum(list_transform(list_intersect(ra.sa, ra.ta),
              lambda x: least(len(list_filter(ra.sa, lambda y: y = x)), len(list_filter(ra.ta, lambda y: y = x))))), 0) END AS INTEGER)
           AS common_authors,
         coalesce(ra.s_journal = ra.t_journal, false) AS is_same_journal,
         coalesce(d.dot, 0.0) AS text_similarity,
         CAST(coalesce(ps.in_degree, 0) AS INTEGER) AS s_in_degree,
         CAST(coalesce(pt.in_degree, 0) AS INTEGER) AS t_in_degree,
         ps.neighbors AS sn, pt.neighbors AS tn
  FROM ra
  LEFT JOIN dots d ON d.s_id = ra.s_id AND d.t_id = ra.t_id
  LEFT JOIN profile ps ON ps.id = ra.s_id
  LEFT JOIN profile pt ON pt.id = ra.t_id
),
features AS (
  SELECT s_id, t_id, label, year_diff, common_authors, common_authors >= 1 AS is_self_citation, is_same_journal,
         text_similarity, t_in_degree, CAST(t_in_degree - s_in_degree AS INTEGER) AS in_degree_diff,
         CAST(CASE WHEN sn IS NULL OR tn IS NULL THEN 0 ELSE coalesce(list_sum(list_transform(list_intersect(sn, tn),
              lambda x: least(len(list_filter(sn, lambda y: y = x)), len(list_filter(tn, lambda y: y = x))))), 0) END AS INTEGER)
           AS common_neighbors,
         sn, tn, s_in_degree
  FROM featured
),
feature_rows AS (
  SELECT s_id, t_id, label, year_diff, common_authors, is_self_citation, is_same_journal, text_similarity,
         t_in_degree, in_degree_diff, common_neighbors,
         CASE WHEN sn IS NULL OR tn IS NULL THEN 0.0
              ELSE common_neighbors / len(list_distinct(list_concat(sn, tn))) END AS jaccard
  FROM features
)
