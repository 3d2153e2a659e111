-- uses: episode_table
WITH episodes AS (
    SELECT * FROM episode_table WHERE patient_id IS NOT NULL AND n_days IS NOT NULL
), onsets AS (
    SELECT DISTINCT patient_id, start_date
    FROM episodes e
    WHERE NOT EXISTS (SELECT 1 FROM episodes o
                      WHERE o.patient_id = e.patient_id AND e.start_date - 1 BETWEEN o.start_date AND o.end_date)
)
SELECT o.patient_id, o.start_date, max(e.end_date) AS end_date, (max(e.end_date) - o.start_date + 1)::INT AS n_days,
       count(*) AS n_episodes,
       (o.start_date - lag(max(e.end_date)) OVER (PARTITION BY o.patient_id ORDER BY o.start_date) - 1)::INT AS gap_days
FROM episodes e ASOF JOIN onsets o ON o.patient_id = e.patient_id AND e.start_date >= o.start_date
GROUP BY o.patient_id, o.start_date
