-- uses: _job_searches_without_ids, _cv_searches_without_ids
-- Filter keys that searches hold with a value, by side.
WITH found AS (
    SELECT 'jobs' AS side, row_number() OVER () AS n, filters, usr_id AS id, search_date FROM _job_searches_without_ids
    UNION ALL
    SELECT 'cvs', row_number() OVER (), filters, emp_id, search_date FROM _cv_searches_without_ids
),
keys AS (
    SELECT DISTINCT f.side, f.n, f.id, f.search_date, j.key
    FROM found f, json_each(CASE WHEN json_type(f.filters) = 'OBJECT' THEN f.filters ELSE '{}' END) j
    WHERE j.type <> 'NULL'
),
sizes AS (SELECT side, count(*) AS n_rows FROM found GROUP BY side)
SELECT k.side, k.key AS filter_key,
       CASE k.side WHEN 'jobs' THEN k.key IN (
           'city_id', 'contract_type_id', 'exclude_aggregator', 'hierarchical_level_id', 'is_premium_job_ad',
           'ppd_profile_id', 'professional_area_id', 'recency_in_days', 'region_id', 'salary_range_id', 'segment_id',
           'state_id', 'work_model')
       ELSE k.key IN (
           'age_id', 'city_id', 'country_id', 'disability_profile_id', 'filter_query', 'gender', 'geolocation',
           'hierarchical_level_id', 'is_employed', 'languages', 'professional_area_id', 'profile_id', 'region_id',
           'salary_range_id', 'state_id', 'updated_date', 'zone') END AS declared,
       count(*) AS searches, count(*) / any_value(n_rows) AS share,
       count(DISTINCT k.id) + max(CASE WHEN k.id IS NULL THEN 1 ELSE 0 END) AS ids,
       min(k.search_date) AS first_date, max(k.search_date) AS last_date
FROM keys k JOIN sizes USING (side)
GROUP BY k.side, k.key
