-- uses: subject_visits, kept_forms, merged_episode_spells, collapse_choice_questions
WITH observed AS (
    SELECT k.patient_id, k.form_id, f.form_date AS enrolled_on,
           (SELECT max(form_date) FROM forms h WHERE h.patient_id = k.patient_id AND h.form_type_id = 11) AS seen_on
    FROM kept_forms k JOIN forms f ON f.id = k.form_id
    WHERE k.form_type_id = 1 AND k.visit_month = 0 AND k.patient_id IN (SELECT patient_id FROM subject_visits)
), outcomes AS (
    SELECT form_id, (coalesce(min(start_date), seen_on) - enrolled_on)::INT AS day, count(start_date) > 0 AS is_event
    FROM observed o
    LEFT JOIN merged_episode_spells s
           ON s.patient_id = o.patient_id AND start_date > enrolled_on AND start_date <= seen_on
    WHERE seen_on > enrolled_on
    GROUP BY form_id, enrolled_on, seen_on
), members AS (
    SELECT NULL::BIGINT AS input_id, day, is_event FROM outcomes
    UNION ALL
    SELECT single_input_id, day, is_event
    FROM outcomes JOIN collapse_choice_questions USING (form_id)
    WHERE single_input_id IS NOT NULL
), days AS (
    SELECT d.input_id, d.day, count(*) AS n_at_risk, count(*) FILTER (m.day = d.day AND is_event) AS n_events,
           count(*) FILTER (m.day = d.day AND NOT is_event) AS n_censored
    FROM (SELECT DISTINCT input_id, day FROM members) d
    JOIN members m ON m.input_id IS NOT DISTINCT FROM d.input_id AND m.day >= d.day
    GROUP BY d.input_id, d.day
)
SELECT *, product(1 - n_events / n_at_risk) OVER so_far AS survival,
       nullif(survival, 0) * sqrt(sum(n_events / n_at_risk / nullif(n_at_risk - n_events, 0)) OVER so_far) AS std_error
FROM days
WINDOW so_far AS (PARTITION BY input_id ORDER BY day)
