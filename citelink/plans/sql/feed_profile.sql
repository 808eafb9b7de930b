-- The profile of the citation feed: every row an edge citing_id -> cited_id.
edges AS (SELECT citing_id AS s_id, cited_id AS t_id FROM citations)
