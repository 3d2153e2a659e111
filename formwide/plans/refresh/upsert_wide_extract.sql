-- uses: entry_columns, answer_cells
SELECT f.id AS form_id, f.patient_id,
       coalesce(list(coalesce(if(e.is_detail, c.detail, c.value), '') ORDER BY e.ordinal, e.is_detail)
                    FILTER (e.input_id IS NOT NULL), []) AS cells,
       (SELECT least(greatest(max(year(timezone('UTC', saved_at))) - 2022, 0), 2)::INT
        FROM counted_responses r WHERE r.form_id = f.id) AS last_batch
FROM forms f
LEFT JOIN entry_columns e USING (form_type_id)
LEFT JOIN answer_cells c ON c.form_id = f.id AND c.input_id = e.input_id
WHERE f.form_type_id = 3
GROUP BY f.id, f.patient_id
