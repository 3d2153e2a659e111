-- uses: history_slot_values
SELECT form_id, idx, patient_id,
       coalesce(list(value ORDER BY slot) FILTER (variable = 'epi_name'), []) AS ailments,
       coalesce(list(value ORDER BY slot) FILTER (variable = 'epi_signe'), []) AS signs,
       max(day) FILTER (variable = 'epi_date_debut' AND slot = 1) AS start_date,
       max(day) FILTER (variable = 'epi_date_fin' AND slot = 1) AS end_date,
       CASE WHEN end_date >= start_date THEN (end_date - start_date + 1)::INT END AS n_days,
       max(value) FILTER (variable = 'epi_soin' AND slot = 1) AS treated,
       max(value) FILTER (variable = 'epi_soin_nom' AND slot = 1) AS treatment
FROM (
    SELECT form_id, idx, patient_id, slot, value, lower(var_name) AS variable, trim(value, ' ') AS typed,
           CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '1583'
                THEN try_cast(typed AS DATE) END AS day
    FROM history_slot_values JOIN history_slot_columns USING (ordinal) JOIN forms ON id = form_id
)
WHERE typed <> ''
GROUP BY form_id, idx, patient_id
