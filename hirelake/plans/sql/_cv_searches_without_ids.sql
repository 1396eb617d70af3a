-- Recruiter CV searches of every day, without the row id.
WITH s AS (
    SELECT *, timezone('America/Sao_Paulo', CAST(logged_at AS TIMESTAMPTZ)) AS search_datetime,
           CAST(json_extract(request_body, '$.user.company.subscriptions') AS JSON[]) AS subs,
           CASE WHEN json_valid(response_body_custom) THEN CAST(json_extract(response_body_custom, '$.cvs') AS JSON[]) END AS cvs,
           json_extract(request_body, '$.query.filters.cvs') AS f
    FROM request_logs
    WHERE appname = 'talentsearch-api' AND request_body IS NOT NULL AND suffix(uri, '/1.0/resumes/search')
      AND status = '200' AND json_extract_string(request_body, '$.api.origin') = 'logged_search_site_prod'
)
SELECT search_datetime, json_extract_string(request_body, '$.api.origin') AS origin,
       try_cast(json_extract_string(request_body, '$.user.id') AS BIGINT) AS recruiter_id,
       try_cast(json_extract_string(request_body, '$.user.company.id') AS BIGINT) AS emp_id,
       list_transform(subs, lambda x: json_extract_string(x, '$.name')) AS emp_plans,
       list_transform(subs, lambda x: json_extract_string(x, '$.id')) AS emp_plan_ids,
       json_extract_string(request_body, '$.query.keywords') AS keywords,
       CASE WHEN json_type(f) = 'OBJECT' AND len(json_keys(f)) > 0 THEN 1
            WHEN json_type(f) = 'ARRAY' AND json_array_length(f) > 0 THEN 1 ELSE 0 END AS has_filters,
       CASE WHEN json_type(f) <> 'NULL' THEN CAST(f AS VARCHAR) END AS filters,
       try_cast(x_solr_numresults AS INTEGER) AS num_cvs,
       list_transform(cvs, lambda x: json_extract_string(x, '$.cv_id')) AS cv_ids,
       list_transform(cvs, lambda x: json_extract_string(x, '$.usr_id')) AS usr_ids,
       list_transform(cvs, lambda x: json_extract_string(x, '$.standoutLevel')) AS usr_standoutLevel_ids,
       CAST(search_datetime AS DATE) AS search_date,
       year(search_datetime)::INTEGER AS year, month(search_datetime)::INTEGER AS month, day(search_datetime)::INTEGER AS day
FROM s
