-- with:
WITH ids AS (SELECT DISTINCT paper_id FROM papers),
sets AS (
  SELECT 'training' AS pair_set, s_id, t_id FROM labeled_pairs
  UNION ALL SELECT 'candidate' AS pair_set, s_id, t_id FROM candidate_pairs
)
SELECT pair_set, s_id, t_id,
       CASE WHEN s_id NOT IN (SELECT paper_id FROM ids) AND t_id NOT IN (SELECT paper_id FROM ids) THEN 'both'
            WHEN s_id NOT IN (SELECT paper_id FROM ids) THEN 's' ELSE 't' END AS missing
FROM sets
WHERE s_id NOT IN (SELECT paper_id FROM ids) OR t_id NOT IN (SELECT paper_id FROM ids)
