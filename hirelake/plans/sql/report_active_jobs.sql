-- uses: _report_calendar, extract_active_jobs
-- Live jobs by inclusion source and day over the report window.
WITH agg AS (
    SELECT organizacao_inclusao, job_active_date AS dt, count(*) AS n, count(DISTINCT struct_pack(u := vag_id)) AS ids
    FROM extract_active_jobs WHERE job_active_date IN (SELECT d FROM _report_calendar) GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.*, m.d, 0, 0
    FROM (SELECT DISTINCT organizacao_inclusao FROM agg) k, (SELECT d FROM _report_calendar WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT organizacao_inclusao, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       n::BIGINT AS active_jobs, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE n / ids END AS active_jobs_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN (SELECT "date" FROM holidays) THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
