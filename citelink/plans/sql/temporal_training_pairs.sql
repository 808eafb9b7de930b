-- with: nodes, pair_attributes
SELECT s_id, t_id, label, s_year, t_year FROM attrs WHERE s_year > t_year
