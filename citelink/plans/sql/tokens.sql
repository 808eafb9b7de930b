-- Abstract tokens: lower-cased, cut at each ASCII white-space character,
-- trailing empty tokens removed; white space only gives no token.
token_lists AS (
  SELECT paper_id,
         CASE WHEN regexp_replace(lower(coalesce(abstract, '')), '[ \t\n\x0b\f\r]+$', '') = ''
                   AND coalesce(abstract, '') <> '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(coalesce(abstract, '')), '[ \t\n\x0b\f\r]+$', ''),
                                         '[ \t\n\x0b\f\r]') END AS tokens
  FROM nodes
),
tokens AS (SELECT paper_id, unnest(tokens) AS token FROM token_lists)
