-- Eligible class rows with all their columns.
SELECT * FROM (${valid_classes}) WHERE cla_s_date <= '${as_of}'
