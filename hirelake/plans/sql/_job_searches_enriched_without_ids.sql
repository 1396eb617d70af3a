-- uses: _job_searches_without_ids, end_of_day_plan
-- Job searches with filter columns, end-of-day plan, paid flag and tags, without the row id and keyword forms.
WITH s AS (SELECT *, CAST(filters AS JSON) AS f FROM _job_searches_without_ids)
SELECT s.* EXCLUDE (f),
       CASE json_type(f, '$.city_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.city_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.city_id') AS VARCHAR) ELSE json_extract_string(f, '$.city_id') END AS city_id,
       CASE json_type(f, '$.contract_type_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.contract_type_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.contract_type_id') AS VARCHAR) ELSE json_extract_string(f, '$.contract_type_id') END AS contract_type_id,
       CASE json_type(f, '$.exclude_aggregator') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.exclude_aggregator') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.exclude_aggregator') AS VARCHAR) ELSE json_extract_string(f, '$.exclude_aggregator') END AS exclude_aggregator,
       CASE json_type(f, '$.hierarchical_level_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.hierarchical_level_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.hierarchical_level_id') AS VARCHAR) ELSE json_extract_string(f, '$.hierarchical_level_id') END AS hierarchical_level_id,
       CASE json_type(f, '$.is_premium_job_ad') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.is_premium_job_ad') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.is_premium_job_ad') AS VARCHAR) ELSE json_extract_string(f, '$.is_premium_job_ad') END AS is_premium_job_ad,
       CASE json_type(f, '$.ppd_profile_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.ppd_profile_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.ppd_profile_id') AS VARCHAR) ELSE json_extract_string(f, '$.ppd_profile_id') END AS ppd_profile_id,
       CASE json_type(f, '$.professional_area_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.professional_area_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.professional_area_id') AS VARCHAR) ELSE json_extract_string(f, '$.professional_area_id') END AS professional_area_id,
       CASE json_type(f, '$.recency_in_days') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.recency_in_days') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.recency_in_days') AS VARCHAR) ELSE json_extract_string(f, '$.recency_in_days') END AS recency_in_days,
       CASE json_type(f, '$.region_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.region_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.region_id') AS VARCHAR) ELSE json_extract_string(f, '$.region_id') END AS region_id,
       CASE json_type(f, '$.salary_range_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.salary_range_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.salary_range_id') AS VARCHAR) ELSE json_extract_string(f, '$.salary_range_id') END AS salary_range_id,
       CASE json_type(f, '$.segment_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.segment_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.segment_id') AS VARCHAR) ELSE json_extract_string(f, '$.segment_id') END AS segment_id,
       CASE json_type(f, '$.state_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.state_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.state_id') AS VARCHAR) ELSE json_extract_string(f, '$.state_id') END AS state_id,
       CASE json_type(f, '$.work_model') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.work_model') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.work_model') AS VARCHAR) ELSE json_extract_string(f, '$.work_model') END AS work_model,
       CAST(s.search_date AS TIMESTAMP) + INTERVAL '23:59:59.999' AS join_date,
       p.plano_id, p.user_plan, p.user_plan_price, p.subscription,
       (CASE WHEN p.subscription IN ('Pro', 'Pro+', 'Pro Básico', 'Pagantes (antigo)') THEN 1
             WHEN p.subscription IN ('Gratuito', 'Gratuito (antigo)') THEN 0 END)::INTEGER AS fl_paid_user,
       array_to_string(list_transform(string_split(s.query_classification, ','),
           lambda x: coalesce(regexp_extract(x, '([\pL\pN_]+):', 1), '')), '-') AS query_classification_tags
FROM s LEFT JOIN end_of_day_plan p ON p.usr_id = s.usr_id AND p.search_date = s.search_date
