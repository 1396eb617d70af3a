-- uses: _report_calendar, _report_window_applies
-- Applications and distinct applicants per report channel and day, every day filled for every channel.
WITH agg AS (
    SELECT report_channel, dt, count(*) AS applies, count(DISTINCT struct_pack(u := usr_id)) AS ids
    FROM _report_window_applies GROUP BY ALL
), grid AS (
    SELECT k.report_channel, c.d AS dt FROM (SELECT DISTINCT report_channel FROM agg) k, _report_calendar c
), filled AS (
    SELECT g.report_channel, g.dt, coalesce(a.applies, 0) AS applies, coalesce(a.ids, 0) AS ids
    FROM grid g LEFT JOIN agg a ON a.report_channel IS NOT DISTINCT FROM g.report_channel AND a.dt = g.dt
)
SELECT report_channel, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       applies::BIGINT AS applies, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE applies / ids END AS applies_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                        '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                        '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
