-- uses: analysis_fields
SELECT f.mode, r.idsubj,
       CASE WHEN r.date_formulaire >= '1583'
            THEN upper(strftime(try_cast(r.date_formulaire AS DATE), '%d-%b-%y')) END AS form_date_shown,
       try_cast(r.mois_visite AS INT) AS mois_visite, f.column_no, coalesce(c.label, c.header_name) AS caption, f.code,
       if(f.kind = 'date', upper(strftime(f.day, '%d-%b-%y')), f.field) AS shown
FROM analysis_fields f
JOIN mode_columns c ON c.mode = f.mode AND c.column_no = f.column_no
JOIN mode_records r ON r.mode = f.mode AND r.form_id = f.form_id
WHERE if(f.kind = 'date', f.day IS NOT NULL, f.typed <> '')
