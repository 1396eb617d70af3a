-- uses: extract_applies, _job_searches_without_ids
-- Applications with the latest earlier search of the same candidate that listed the job.
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM _job_searches_without_ids),
pieces AS (
    SELECT n, unnest(string_split(jobids, ',')) AS piece, generate_subscripts(string_split(jobids, ','), 1) AS place FROM numbered
),
listed AS (
    SELECT n, try_cast(trim(piece, E' \t\r\n') AS BIGINT) AS job, min(place)::INTEGER AS job_position
    FROM pieces GROUP BY ALL
),
matched AS (
    SELECT a.*, s.search_datetime, l.job_position, s.keywords, s.origin AS search_origin,
           count(*) OVER (PARTITION BY a.ID_ENVO_CRRO) AS searches,
           row_number() OVER (PARTITION BY a.ID_ENVO_CRRO
               ORDER BY s.search_datetime DESC, l.job_position, s.keywords NULLS LAST, s.origin NULLS LAST) AS place
    FROM extract_applies a
    JOIN listed l ON l.job = a.vag_id
    JOIN numbered s ON s.n = l.n AND s.usr_id = a.usr_id AND s.search_datetime <= a.apply_datetime
)
SELECT ID_ENVO_CRRO, apply_datetime, usr_id, vag_id, search_datetime, job_position, keywords, search_origin, searches,
       apply_date, year, month, day
FROM matched WHERE place = 1
