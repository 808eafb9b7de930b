-- with:
SELECT DISTINCT a.citing_id AS paper_a, a.cited_id AS paper_b
FROM citations a JOIN citations b ON b.citing_id = a.cited_id AND b.cited_id = a.citing_id
WHERE a.citing_id < a.cited_id
