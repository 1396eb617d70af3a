-- uses: _cv_searches_without_ids
-- CV searches with their filter columns, without the row id and the keyword forms.
WITH s AS (SELECT *, CAST(filters AS JSON) AS f FROM _cv_searches_without_ids)
SELECT * EXCLUDE (f),
       CASE json_type(f, '$.age_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.age_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.age_id') AS VARCHAR) ELSE json_extract_string(f, '$.age_id') END AS age_id,
       CASE json_type(f, '$.city_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.city_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.city_id') AS VARCHAR) ELSE json_extract_string(f, '$.city_id') END AS city_id,
       CASE json_type(f, '$.country_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.country_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.country_id') AS VARCHAR) ELSE json_extract_string(f, '$.country_id') END AS country_id,
       CASE json_type(f, '$.disability_profile_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.disability_profile_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.disability_profile_id') AS VARCHAR) ELSE json_extract_string(f, '$.disability_profile_id') END AS disability_profile_id,
       CASE json_type(f, '$.filter_query') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.filter_query') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.filter_query') AS VARCHAR) ELSE json_extract_string(f, '$.filter_query') END AS filter_query,
       CASE json_type(f, '$.gender') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.gender') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.gender') AS VARCHAR) ELSE json_extract_string(f, '$.gender') END AS gender,
       CASE json_type(f, '$.geolocation') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.geolocation') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.geolocation') AS VARCHAR) ELSE json_extract_string(f, '$.geolocation') END AS geolocation,
       CASE json_type(f, '$.hierarchical_level_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.hierarchical_level_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.hierarchical_level_id') AS VARCHAR) ELSE json_extract_string(f, '$.hierarchical_level_id') END AS hierarchical_level_id,
       CASE json_type(f, '$.is_employed') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.is_employed') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.is_employed') AS VARCHAR) ELSE json_extract_string(f, '$.is_employed') END AS is_employed,
       CASE json_type(f, '$.languages') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.languages') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.languages') AS VARCHAR) ELSE json_extract_string(f, '$.languages') END AS languages,
       CASE json_type(f, '$.professional_area_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.professional_area_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.professional_area_id') AS VARCHAR) ELSE json_extract_string(f, '$.professional_area_id') END AS professional_area_id,
       CASE json_type(f, '$.profile_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.profile_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.profile_id') AS VARCHAR) ELSE json_extract_string(f, '$.profile_id') END AS profile_id,
       CASE json_type(f, '$.region_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.region_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.region_id') AS VARCHAR) ELSE json_extract_string(f, '$.region_id') END AS region_id,
       CASE json_type(f, '$.salary_range_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.salary_range_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.salary_range_id') AS VARCHAR) ELSE json_extract_string(f, '$.salary_range_id') END AS salary_range_id,
       CASE json_type(f, '$.state_id') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.state_id') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.state_id') AS VARCHAR) ELSE json_extract_string(f, '$.state_id') END AS state_id,
       CASE json_type(f, '$.updated_date') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.updated_date') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.updated_date') AS VARCHAR) ELSE json_extract_string(f, '$.updated_date') END AS updated_date,
       CASE json_type(f, '$.zone') WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN CAST(json_extract(f, '$.zone') AS VARCHAR) WHEN 'ARRAY' THEN CAST(json_extract(f, '$.zone') AS VARCHAR) ELSE json_extract_string(f, '$.zone') END AS zone
FROM s
