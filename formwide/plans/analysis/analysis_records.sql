-- uses: analysis_fields
SELECT r.mode, r.idsubj,
       CASE WHEN r.date_formulaire >= '1583' THEN try_cast(r.date_formulaire AS DATE) END AS date_formulaire,
       try_cast(r.mois_visite AS INT) AS mois_visite,
       coalesce(codes, []) AS codes, coalesce(dates, []) AS dates, coalesce(texts, []) AS texts
FROM mode_records r
LEFT JOIN (
    SELECT mode, patient_id, form_id,
           list(code ORDER BY column_no) FILTER (kind = 'code') AS codes,
           list(day ORDER BY column_no) FILTER (kind = 'date') AS dates,
           list(field ORDER BY column_no) FILTER (kind = 'text') AS texts
    FROM analysis_fields
    GROUP BY ALL
) f ON f.mode = r.mode AND f.patient_id = r.patient_id AND f.form_id IS NOT DISTINCT FROM r.form_id
WHERE r.patient_id IS NOT NULL
