-- uses: answer_cells
SELECT form_id, elem_id, question_type, count(*)::INT AS n_chosen, list(input_id ORDER BY ordinal) AS input_ids,
       list(option_code ORDER BY ordinal) AS option_codes, list(label ORDER BY ordinal) AS labels,
       CASE WHEN question_type = 'r' AND n_chosen = 1 THEN any_value(input_id) END AS single_input_id,
       question_type = 'r' AND n_chosen > 1 AS is_violation
FROM answer_cells JOIN dictionary_entries USING (input_id)
WHERE nominal
GROUP BY form_id, elem_id, question_type
