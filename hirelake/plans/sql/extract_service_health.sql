-- Daily request counts per product channel and status class under the nine health rules,
-- every arrival day. A row counts once per rule it meets.
WITH l AS (
    SELECT engine, uri, status, request_body,
           try_cast(year || '-' || month || '-' || day AS DATE) AS log_date,
           CASE WHEN json_valid(request_body) THEN json_extract_string(request_body, '$.context.origin') END AS ctx
    FROM request_logs
), m AS (
    SELECT log_date, engine, status, 'busca_de_vagas' AS origin FROM l
    WHERE engine = 'jobsearch-api' AND uri <> '/1.0/search/jobs/related-search'
      AND request_body IS NOT NULL AND strpos(request_body, 'comm_jobalert') = 0
    UNION ALL
    SELECT log_date, engine, status, o FROM (
        SELECT log_date, engine, status, CASE
            WHEN strpos(uri, '/v2/delivery/registry/sugestao_delivery_ativos') > 0 THEN 'registry_sugestao_delivery_ativos'
            WHEN strpos(uri, '/v2/delivery/registry/sugestao_delivery_inativos') > 0 THEN 'registry_sugestao_delivery_inativos'
            WHEN strpos(uri, '/v2/delivery/registry/aviso_de_vagas') > 0 THEN 'registry_aviso_de_vagas'
            WHEN strpos(uri, '/v2/delivery/recs/sugestao_delivery_ativos') > 0 THEN 'sugestao_delivery_ativos'
            WHEN strpos(uri, '/v2/delivery/recs/sugestao_delivery_inativos') > 0 THEN 'sugestao_delivery_inativos'
            WHEN strpos(uri, '/v2/delivery/recs/aviso_de_vagas') > 0 THEN 'aviso_de_vagas' END AS o
        FROM l WHERE engine = 'recommendation-b2c-delivery'
    ) WHERE o IS NOT NULL
    UNION ALL
    SELECT log_date, engine, status, ctx FROM l WHERE engine IN ('recommendation-b2c-api', 'recommendation-b2b-api')
    UNION ALL
    SELECT log_date, engine, status, 'similar_jobs' FROM l WHERE engine = 'similar-jobs'
    UNION ALL
    SELECT log_date, engine, status, 'vagas_gratis' FROM l WHERE engine = 'recommendation-b2b-scorer'
    UNION ALL
    SELECT log_date, engine, status, 'talent_search' FROM l WHERE engine = 'talentsearch-api'
    UNION ALL
    SELECT log_date, engine, status, 'auto_apply' FROM l WHERE engine = 'jobsearch-api' AND uri = '/1.0/search/jobs/auto-apply'
    UNION ALL
    SELECT log_date, engine, status, 'aviso_de_vagas' FROM l WHERE engine = 'jobsearch-api' AND strpos(request_body, 'comm_jobalert') > 0
), labelled AS (
    SELECT log_date,
        CASE
            WHEN origin = 'busca_de_vagas' THEN 'Busca de Vagas'
            WHEN origin IN ('sugestao', 'app_home_candidate', 'sugestao_mobile') THEN 'Sugestão de Vagas'
            WHEN origin IN ('registry_sugestao_delivery_ativos', 'sugestao_delivery_ativos') THEN 'Sugestão Delivery'
            WHEN origin = 'aviso_de_vagas' AND engine = 'jobsearch-api' THEN 'Aviso de Vagas'
            WHEN origin IN ('aviso_de_vagas', 'registry_aviso_de_vagas') AND engine = 'recommendation-b2c-delivery' THEN 'Aviso de Vagas'
            WHEN origin = 'similar_jobs' THEN 'Vagas Similares'
            WHEN origin = 'auto_apply' THEN 'Auto-Apply'
            WHEN origin = 'vagas_gratis' THEN 'Vagas Gratis'
            WHEN origin = 'triagem-auto' THEN 'Triagem'
            WHEN origin = 'rp-light' THEN 'RP Light'
            WHEN origin = 'talent_search' THEN 'Recrutamento Perfeito'
            ELSE 'Outros' END AS channel,
        CASE
            WHEN try_cast(status AS INTEGER) BETWEEN 100 AND 199 THEN 'Information'
            WHEN try_cast(status AS INTEGER) BETWEEN 200 AND 299 THEN 'Success'
            WHEN try_cast(status AS INTEGER) BETWEEN 300 AND 399 THEN 'Redirect'
            WHEN try_cast(status AS INTEGER) BETWEEN 400 AND 499 THEN 'Client Error'
            WHEN try_cast(status AS INTEGER) BETWEEN 500 AND 599 THEN 'Server Error' END AS status_label
    FROM m
)
SELECT log_date, channel, status_label, count(*)::BIGINT AS status_hit,
       year(log_date)::INTEGER AS year, month(log_date)::INTEGER AS month, day(log_date)::INTEGER AS day
FROM labelled WHERE status_label IS NOT NULL
GROUP BY log_date, channel, status_label
