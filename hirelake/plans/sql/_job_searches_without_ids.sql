-- Successful organic job searches of every day, without the row id.
WITH s AS (
    SELECT *, timezone('America/Sao_Paulo', CAST(logged_at AS TIMESTAMPTZ)) AS search_datetime
    FROM request_logs
    WHERE engine = 'jobsearch-api' AND status = '200' AND request_body IS NOT NULL AND uri = '/1.0/search/jobs'
      AND json_extract_string(request_body, '$.api.service') = 'search'
      AND length(x_solr_jobids) > 0
      AND try_cast(json_extract_string(x_solr_numresults, '$.jobAds') AS INTEGER) > 0
      AND json_extract_string(request_body, '$.api.origin') IN
          ('job-search-web', 'ios_search', 'android_search', 'site_search', 'area_candidate_search')
)
SELECT try_cast(json_extract_string(request_body, '$.user.candidate_id') AS BIGINT) AS usr_id,
       CASE x_is_subscriber WHEN 'true' THEN true WHEN 'false' THEN false END AS is_subscriber,
       x_solr_jobids AS jobids,
       CASE WHEN lower(json_extract_string(request_body, '$.query.filters.jobs.is_premium_job_ad')) = 'true' THEN 1 ELSE 0 END AS is_pja,
       search_datetime, x_query_classification AS query_classification,
       json_extract_string(request_body, '$.query.keywords') AS keywords,
       CASE WHEN json_type(json_extract(request_body, '$.query.filters.jobs')) <> 'NULL'
            THEN CAST(json_extract(request_body, '$.query.filters.jobs') AS VARCHAR) END AS filters,
       json_extract_string(request_body, '$.api.origin') AS origin,
       json_extract_string(request_body, '$.browser.device') AS browser_device,
       CAST(search_datetime AS DATE) AS search_date,
       year(search_datetime)::INTEGER AS year, month(search_datetime)::INTEGER AS month, day(search_datetime)::INTEGER AS day
FROM s
