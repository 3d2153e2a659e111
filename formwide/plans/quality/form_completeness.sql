-- uses: answered_questions
SELECT f.id AS form_id, f.form_type_id, count(q.elem_id)::INT AS n_questions, count(a.elem_id)::INT AS n_answered,
       n_answered / nullif(n_questions, 0) AS share, max(a.last_ordinal) AS last_ordinal
FROM forms f
LEFT JOIN (SELECT DISTINCT form_type_id, elem_id FROM dictionary_entries) q USING (form_type_id)
LEFT JOIN answered_questions a ON a.form_id = f.id AND a.elem_id = q.elem_id
GROUP BY f.id, f.form_type_id
