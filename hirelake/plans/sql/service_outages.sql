-- Longest stretches of instants at which a service only answered with server errors.
WITH requests AS (
    SELECT engine, try_cast(logged_at AS TIMESTAMPTZ) AS instant, try_cast(status AS INTEGER) AS code FROM request_logs
),
instants AS (
    SELECT engine, instant, bool_and(code >= 500) AS fails, count(*) AS n
    FROM requests WHERE instant IS NOT NULL AND code BETWEEN 100 AND 599 GROUP BY ALL
),
followed AS (
    SELECT *, min(instant) FILTER (NOT fails)
              OVER (PARTITION BY engine ORDER BY instant ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
    FROM instants
),
outages AS (SELECT engine, min(instant) AS started, ended, sum(n)::BIGINT AS n FROM followed WHERE fails GROUP BY engine, ended)
SELECT engine, timezone('America/Sao_Paulo', started) AS started_at, timezone('America/Sao_Paulo', ended) AS ended_at,
       n AS failed_requests, date_diff('microsecond', started, ended) / 1000000 AS seconds
FROM outages
