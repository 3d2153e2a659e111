-- uses: collapse_choice_questions
SELECT d.input_id, d.form_type_id, d.column_name, d.label, count(c.form_id) AS n_forms,
       count(DISTINCT f.patient_id) AS n_patients, coalesce(any_value(q.n), 0) AS n_respondents,
       n_forms / nullif(n_respondents, 0) AS share
FROM dictionary_entries d
LEFT JOIN answer_cells c USING (input_id)
LEFT JOIN forms f ON f.id = c.form_id
LEFT JOIN (SELECT elem_id, count(*) AS n FROM collapse_choice_questions GROUP BY 1) q USING (elem_id)
WHERE d.nominal
GROUP BY 1, 2, 3, 4
