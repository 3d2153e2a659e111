-- uses: exported_fields
SELECT *,
       CASE WHEN kind = 'code' AND typed <> ''
            THEN dense_rank() OVER (PARTITION BY mode, column_no, typed = '' ORDER BY field)::INT END AS code,
       CASE WHEN kind = 'date' AND regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '1583'
            THEN try_cast(typed AS DATE) END AS day
FROM (SELECT *, trim(field, ' ') AS typed FROM exported_fields WHERE mode <> 'all')
