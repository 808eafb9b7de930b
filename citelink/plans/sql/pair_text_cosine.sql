-- with: nodes, tokens, token_buckets, weights, pair_attributes
SELECT a.s_id, a.t_id, a.label,
       CASE WHEN ns.norm > 0 AND nt.norm > 0 THEN coalesce(d.dot, 0.0) / (ns.norm * nt.norm) ELSE 0.0 END AS text_similarity
FROM attrs a
LEFT JOIN (
  SELECT p.s_id, p.t_id, sum(ws.weight * wt.weight) AS dot
  FROM (SELECT DISTINCT s_id, t_id FROM attrs) p
  JOIN weights ws ON ws.paper_id = p.s_id
  JOIN weights wt ON wt.paper_id = p.t_id AND wt.bucket = ws.bucket
  GROUP BY p.s_id, p.t_id
) d ON d.s_id = a.s_id AND d.t_id = a.t_id
LEFT JOIN (SELECT paper_id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY paper_id) ns ON ns.paper_id = a.s_id
LEFT JOIN (SELECT paper_id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY paper_id) nt ON nt.paper_id = a.t_id
