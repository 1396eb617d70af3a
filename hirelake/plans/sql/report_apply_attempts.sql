-- uses: _report_calendar, enrich_apply_attempts
-- Application attempts and distinct users by channel, tier and day over the report window, whole days filled.
WITH agg AS (
    SELECT report_channel, subscription, apply_attempt_date AS dt, count(*) AS n, count(DISTINCT struct_pack(u := usr_id)) AS ids
    FROM enrich_apply_attempts WHERE apply_attempt_date IN (SELECT d FROM _report_calendar) GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.report_channel, k.subscription, m.d, 0, 0
    FROM (SELECT DISTINCT report_channel, subscription FROM agg) k,
         (SELECT d FROM _report_calendar WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT report_channel, subscription, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       n::BIGINT AS apply_attempts, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE n / ids END AS apply_attempts_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                        '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                        '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
