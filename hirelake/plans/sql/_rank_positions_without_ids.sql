-- One row per ranked CV position of every day, without the request and row ids.
WITH req AS (
    SELECT timezone('America/Sao_Paulo', CAST(logged_at AS TIMESTAMPTZ)) AS standout_datetime,
           year || '-' || month || '-' || day AS daystamp,
           json_extract_string(request_body, '$.origin') AS origin,
           CASE WHEN json_valid(response_body_custom) THEN CAST(json_extract(response_body_custom, '$.positions') AS JSON[]) END AS positions,
           CASE WHEN json_valid(response_body_custom) THEN CAST(json_extract(response_body_custom, '$.errors') AS JSON[]) END AS errors
    FROM request_logs
    WHERE engine = 'recommendation-b2b-cv-position' AND uri = '/cv_rank_position/' AND status = '200'
      AND request_body IS NOT NULL
), pos AS (SELECT *, unnest(positions) AS p FROM req WHERE positions IS NOT NULL)
SELECT standout_datetime, daystamp, origin,
       json_extract_string(p, '$.job_id') AS job_id, json_extract_string(p, '$.candidate_id') AS user_id,
       json_extract_string(p, '$.cv_profile_id') AS profile_id, json_extract_string(p, '$.paying_position') AS paying_position,
       json_extract_string(p, '$."non-paying_position"') AS non_paying_position, json_extract_string(p, '$.score') AS score,
       json_extract_string(p, '$.position."100"') AS position_100, json_extract_string(p, '$.position."200"') AS position_200,
       json_extract_string(p, '$.position."300"') AS position_300, json_extract_string(p, '$.position."400"') AS position_400,
       json_extract_string(p, '$.label') AS label, json_extract_string(p, '$.total_of_cvs') AS total_cvs,
       list_transform(errors, lambda x: json_extract_string(x, '$.job_id')) AS job_ids_error,
       list_transform(errors, lambda x: json_extract_string(x, '$.error_id')) AS erro_ids,
       CAST(standout_datetime AS DATE) AS standout_date,
       year(standout_datetime)::INTEGER AS year, month(standout_datetime)::INTEGER AS month, day(standout_datetime)::INTEGER AS day
FROM pos
