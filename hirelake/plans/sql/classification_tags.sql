-- Tag string of every distinct query-classification header.
WITH h AS (SELECT DISTINCT x_query_classification AS q FROM request_logs WHERE x_query_classification IS NOT NULL)
SELECT q AS query_classification,
       array_to_string(list_transform(string_split(q, ','), lambda p: coalesce(regexp_extract(p, '([\pL\pN_]+):', 1), '')), '-')
           AS query_classification_tags
FROM h
