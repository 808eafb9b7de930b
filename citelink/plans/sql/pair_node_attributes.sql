-- with: nodes, pair_attributes
SELECT s_id, t_id, label, s_year, t_year, s_authors, t_authors, s_journal, t_journal FROM attrs
