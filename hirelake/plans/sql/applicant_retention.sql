-- uses: origin_channels
-- New applicants by first month and channel, and how many apply again in later months.
WITH firsts AS (
    SELECT ID_USRO, min_by(a, (DT_ENVO_CRRO, ID_ENVO_CRRO)) AS a FROM applications a GROUP BY 1
),
cohorts AS (
    SELECT f.ID_USRO, date_trunc('month', f.a.DT_ENVO_CRRO)::DATE AS cohort_month, o.report_channel
    FROM firsts f LEFT JOIN origin_channels o ON o.ID_ORGM_ENVO_CRRO = f.a.ID_ORGM_ENVO_CRRO
),
sizes AS (SELECT cohort_month, report_channel, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
actives AS (
    SELECT cohort_month, report_channel, date_diff('month', cohort_month, DT_ENVO_CRRO::DATE)::INTEGER AS months_since,
           count(DISTINCT ID_USRO) AS active
    FROM cohorts JOIN applications USING (ID_USRO) GROUP BY ALL
)
SELECT a.cohort_month, a.report_channel, months_since, cohort_size, active, active / cohort_size AS retention
FROM actives a JOIN sizes s ON s.cohort_month = a.cohort_month AND s.report_channel IS NOT DISTINCT FROM a.report_channel
