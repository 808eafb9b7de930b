-- with:
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY revised_at DESC) AS newest,
            row_number() OVER (PARTITION BY paper_id ORDER BY revised_at) AS oldest,
            count(*) OVER (PARTITION BY paper_id) AS n_rows
  FROM papers
),
first_v AS (SELECT * FROM ranked WHERE oldest = 1),
last_v AS (SELECT * FROM ranked WHERE newest = 1),
agg AS (
  SELECT paper_id, CAST(count(DISTINCT revised_at) AS BIGINT) AS versions, count(*) AS n_rows,
         min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at
  FROM papers GROUP BY paper_id HAVING count(*) > 1
)
SELECT a.paper_id, a.versions, CAST(a.n_rows - a.versions AS BIGINT) AS copies, a.first_revised_at, a.last_revised_at,
       l.abstract IS DISTINCT FROM f.abstract AS abstract_changed,
       l.journal IS DISTINCT FROM f.journal AS journal_changed,
       l.authors IS DISTINCT FROM f.authors AS authors_changed
FROM agg a JOIN first_v f ON f.paper_id = a.paper_id JOIN last_v l ON l.paper_id = a.paper_id
