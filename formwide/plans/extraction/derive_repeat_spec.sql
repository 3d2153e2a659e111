-- uses: collect_repeated_values
WITH used AS (
    SELECT regexp_replace(var_name, '_\d+$', '') AS variable,
           try_cast(regexp_extract(var_name, '\d+$') AS INT) AS idx, len(vals) AS n_values
    FROM collect_repeated_values
    WHERE len(vals) > 0 AND regexp_full_match(var_name, '(?s).+_[1-9]\d{0,2}')
      AND form_id IN (SELECT id FROM forms WHERE form_type_id = 11)
), needed AS (
    SELECT variable, max(n_values)::INT AS max_occ, unnest(range(1, (SELECT max(idx) FROM used) + 1))::INT AS idx
    FROM used
    GROUP BY variable
)
SELECT variable AS var_name, idx, max_occ,
       (SELECT count(*) FROM used u WHERE u.variable = n.variable AND u.idx = n.idx) AS n_forms,
       (SELECT arg_min(i.max_occ, i.id) FROM idxs i
        WHERE lower(i.var_name) = n.variable AND i.idx = n.idx) AS current_max_occ
FROM needed n
