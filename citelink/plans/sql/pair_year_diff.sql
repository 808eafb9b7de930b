-- with: nodes, pair_attributes
SELECT s_id, t_id, label, CAST(t_year - s_year AS INTEGER) AS year_diff FROM attrs
