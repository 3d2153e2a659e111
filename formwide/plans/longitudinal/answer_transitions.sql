-- uses: kept_forms, collapse_choice_questions
WITH answers AS MATERIALIZED (
    SELECT patient_id, form_id, next_form_id, elem_id, single_input_id AS input_id
    FROM (
        SELECT patient_id, form_id, lead(form_id) OVER (PARTITION BY patient_id ORDER BY visit_month) AS next_form_id
        FROM kept_forms
        WHERE form_type_id = 3
    )
    JOIN collapse_choice_questions USING (form_id)
    WHERE single_input_id IS NOT NULL
)
SELECT a.elem_id, a.input_id AS from_input_id, b.input_id AS to_input_id, count(*) AS n_steps,
       count(DISTINCT a.patient_id) AS n_patients, count(*) / sum(count(*)) OVER (PARTITION BY a.input_id) AS share
FROM answers a JOIN answers b ON b.form_id = a.next_form_id AND b.elem_id = a.elem_id
GROUP BY 1, 2, 3
