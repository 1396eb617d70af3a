-- Subscriptions and plan versions valid at 23:59:59 of every (user, day) with organic job searches.
WITH s AS (
    SELECT try_cast(json_extract_string(request_body, '$.user.candidate_id') AS BIGINT) AS usr_id,
           CAST(timezone('America/Sao_Paulo', CAST(logged_at AS TIMESTAMPTZ)) AS DATE) AS search_date
    FROM request_logs
    WHERE engine = 'jobsearch-api' AND status = '200' AND request_body IS NOT NULL AND uri = '/1.0/search/jobs'
      AND json_extract_string(request_body, '$.api.service') = 'search'
      AND length(x_solr_jobids) > 0
      AND try_cast(json_extract_string(x_solr_numresults, '$.jobAds') AS INTEGER) > 0
      AND json_extract_string(request_body, '$.api.origin') IN
          ('job-search-web', 'ios_search', 'android_search', 'site_search', 'area_candidate_search')
), pairs AS (
    SELECT DISTINCT usr_id, search_date, CAST(search_date AS TIMESTAMP) + INTERVAL '23:59:59' AS instant
    FROM s WHERE usr_id IS NOT NULL
), v AS (
    SELECT p.usr_id, p.search_date, sub.ID_PLNO AS plano_id, lower(h.nome) AS user_plan,
           CASE WHEN isnan(h.valor) THEN NULL ELSE h.valor END AS user_plan_price
    FROM pairs p
    JOIN subscriptions sub ON sub.ID_USRO = p.usr_id AND sub.DT_INI_VGNA <= p.instant AND p.instant <= sub.DT_FIM_VGNA
    LEFT JOIN plan_history h ON h.plano_id = sub.ID_PLNO AND h.date_from <= p.instant AND p.instant <= h.date_to
)
SELECT usr_id, search_date, plano_id, user_plan, user_plan_price,
    CASE
        WHEN user_plan IS NULL OR strpos(user_plan, 'none') > 0 THEN 'Não Consta'
        WHEN strpos(user_plan, 'limitad') > 0 THEN 'Gratuito'
        WHEN user_plan_price > 0 AND strpos(user_plan, 'basic') > 0 THEN 'Pro Básico'
        WHEN user_plan_price > 0 AND strpos(user_plan, 'pro+') > 0 THEN 'Pro+'
        WHEN user_plan_price > 0 AND strpos(user_plan, 'upgrade') > 0 THEN 'Pro'
        WHEN user_plan_price > 0 THEN 'Pagantes (antigo)'
        WHEN user_plan_price = 0 THEN 'Gratuito (antigo)'
        ELSE 'Não Consta' END AS subscription
FROM v
