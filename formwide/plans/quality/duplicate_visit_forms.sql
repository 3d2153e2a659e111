-- uses: kept_forms, answer_cells
SELECT f.id AS form_id, k.form_id AS kept_form_id, f.patient_id, f.form_type_id, f.visit_month,
       count(*) FILTER (here.value = kept.value AND here.detail = kept.detail)::INT AS n_equal,
       count(*) FILTER (here.value <> kept.value OR here.detail <> kept.detail)::INT AS n_different,
       (count(here.input_id) - count(kept.input_id))::INT AS n_only_here,
       ((SELECT count(*) FROM answer_cells c WHERE c.form_id = k.form_id) - count(kept.input_id))::INT AS n_only_kept
FROM forms f
JOIN kept_forms k USING (patient_id, form_type_id, visit_month)
LEFT JOIN answer_cells here ON here.form_id = f.id
LEFT JOIN answer_cells kept ON kept.form_id = k.form_id AND kept.input_id = here.input_id
WHERE f.id <> k.form_id
GROUP BY f.id, k.form_id, f.patient_id, f.form_type_id, f.visit_month
