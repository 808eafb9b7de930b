-- with: nodes, tokens
SELECT paper_id, tokens FROM token_lists
