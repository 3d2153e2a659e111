-- uses: exported_fields
SELECT mode, form_type_id, true AS is_header,
       concat_ws(';', 'idsubj;date_formulaire;mois_visite',
                 string_agg(header_name, ';' ORDER BY column_no), 'FIN') AS line
FROM (SELECT DISTINCT mode, form_type_id FROM mode_records) LEFT JOIN mode_columns USING (mode, form_type_id)
GROUP BY mode, form_type_id
UNION ALL
SELECT r.mode, r.form_type_id, false, concat_ws(';', idsubj, date_formulaire, mois_visite, fields, 'FIN')
FROM mode_records r
LEFT JOIN (
    SELECT mode, form_type_id, patient_id, form_id, string_agg(field, ';' ORDER BY column_no) AS fields
    FROM exported_fields
    GROUP BY ALL
) f ON f.mode = r.mode AND f.form_type_id = r.form_type_id AND f.patient_id = r.patient_id
   AND f.form_id IS NOT DISTINCT FROM r.form_id
WHERE r.patient_id IS NOT NULL
