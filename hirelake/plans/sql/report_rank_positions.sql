-- uses: _report_calendar
-- Ranked CV positions and distinct candidates by request origin, label and day over the report window.
WITH req AS (
    SELECT CAST(timezone('America/Sao_Paulo', CAST(logged_at AS TIMESTAMPTZ)) AS DATE) AS dt,
           json_extract_string(request_body, '$.origin') AS origin,
           CASE WHEN json_valid(response_body_custom) THEN CAST(json_extract(response_body_custom, '$.positions') AS JSON[]) END AS positions
    FROM request_logs
    WHERE engine = 'recommendation-b2b-cv-position' AND uri = '/cv_rank_position/' AND status = '200'
      AND request_body IS NOT NULL
), pos AS (
    SELECT dt, origin, json_extract_string(p, '$.candidate_id') AS user_id, json_extract_string(p, '$.label') AS label
    FROM (SELECT dt, origin, unnest(positions) AS p FROM req WHERE positions IS NOT NULL)
    WHERE dt IN (SELECT d FROM _report_calendar)
), agg AS (
    SELECT origin, label, dt, count(*) AS n, count(DISTINCT struct_pack(u := user_id)) AS ids FROM pos GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.origin, k.label, m.d, 0, 0
    FROM (SELECT DISTINCT origin, label FROM agg) k, (SELECT d FROM _report_calendar WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT origin, label, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       n::BIGINT AS standouts, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE n / ids END AS standouts_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                        '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                        '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
