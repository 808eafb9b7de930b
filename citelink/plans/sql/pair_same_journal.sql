-- with: nodes, pair_attributes
SELECT s_id, t_id, label, coalesce(s_journal = t_journal, false) AS is_same_journal FROM attrs
