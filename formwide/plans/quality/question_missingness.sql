-- uses: answered_questions
SELECT q.elem_id, grouping(visit_month) = 1 AS all_months, visit_month, f.form_type_id, count(*) AS n_forms,
       count(*) - count(a.elem_id) AS n_missing, n_missing / n_forms AS missing_share
FROM forms f
JOIN (SELECT DISTINCT form_type_id, elem_id FROM dictionary_entries) q USING (form_type_id)
LEFT JOIN answered_questions a ON a.form_id = f.id AND a.elem_id = q.elem_id
GROUP BY q.elem_id, f.form_type_id, ROLLUP (visit_month)
