SELECT *, (SELECT count(*) FROM patients p WHERE p.idsubj = listed.idsubj) AS n_patients
FROM (
    SELECT trim(raw_line, ' ' || chr(9) || chr(13)) AS idsubj, min(line_no) AS first_line_no, count(*) AS times_listed
    FROM cohort_lines
    GROUP BY 1
) listed
WHERE regexp_full_match(idsubj, '[0-9]{6}') AND idsubj <> '000000'
