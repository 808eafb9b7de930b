-- with: nodes, edges, profile, tokens, token_buckets, weights, training_rows, pair_features
-- Mean of each training feature per year of the citing paper.
SELECT n.year AS s_year, CAST(count(*) AS BIGINT) AS rows,
       avg(CAST(f.year_diff AS DOUBLE)) AS year_diff,
       avg(CAST(f.common_authors AS DOUBLE)) AS common_authors,
       avg(CAST(f.is_self_citation AS DOUBLE)) AS is_self_citation,
       avg(CAST(f.is_same_journal AS DOUBLE)) AS is_same_journal,
       avg(CAST(f.text_similarity AS DOUBLE)) AS text_similarity,
       avg(CAST(f.t_in_degree AS DOUBLE)) AS t_in_degree,
       avg(CAST(f.in_degree_diff AS DOUBLE)) AS in_degree_diff,
       avg(CAST(f.common_neighbors AS DOUBLE)) AS common_neighbors,
       avg(CAST(f.jaccard AS DOUBLE)) AS jaccard
FROM feature_rows f JOIN nodes n ON n.paper_id = f.s_id
GROUP BY n.year
