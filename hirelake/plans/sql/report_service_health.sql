-- uses: extract_service_health
-- Request hits by channel, status class and day over October 2023 to March 2024, whole days filled.
WITH cal AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
), agg AS (
    SELECT channel, status_label, log_date AS dt, sum(status_hit)::BIGINT AS status_hits
    FROM extract_service_health WHERE log_date IN (SELECT d FROM cal) GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.channel, k.status_label, m.d, 0
    FROM (SELECT DISTINCT channel, status_label FROM agg) k, (SELECT d FROM cal WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT channel, status_label, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       status_hits::BIGINT AS status_hits,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
