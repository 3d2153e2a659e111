-- uses: answer_cells
SELECT form_id, elem_id, max(ordinal) AS last_ordinal
FROM answer_cells JOIN dictionary_entries USING (input_id)
WHERE nominal OR trim(value, ' ') <> ''
GROUP BY form_id, elem_id
