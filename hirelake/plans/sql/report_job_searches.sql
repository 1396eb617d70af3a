-- uses: _report_calendar, _job_searches_enriched_without_ids
-- Job searches and searchers by plan tier, paid flag, query tags and day over the report window.
WITH agg AS (
    SELECT subscription, fl_paid_user, query_classification_tags, search_date AS dt, count(*) AS n, count(DISTINCT struct_pack(u := usr_id)) AS ids
    FROM _job_searches_enriched_without_ids WHERE search_date IN (SELECT d FROM _report_calendar) AND is_pja = 0 GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.*, m.d, 0, 0
    FROM (SELECT DISTINCT subscription, fl_paid_user, query_classification_tags FROM agg) k, (SELECT d FROM _report_calendar WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT subscription, fl_paid_user, query_classification_tags, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       n::BIGINT AS searches, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE n / ids END AS searches_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN (SELECT "date" FROM holidays) THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
