-- uses: entry_columns, answer_cells
SELECT *, (SELECT count(*) FROM answer_cells c WHERE c.input_id = flagged.input_id) AS n_cells
FROM (
    SELECT input_id, is_detail, form_type_id, column_name,
           count(*) OVER (PARTITION BY form_type_id, lower(column_name)) > 1
               OR lower(column_name) IN ('idsubj', 'date_formulaire', 'mois_visite', 'fin') AS clashes,
           length(column_name) > 64 AS too_long
    FROM entry_columns
) flagged
WHERE clashes OR too_long
