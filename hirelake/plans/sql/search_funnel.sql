-- uses: _job_searches_without_ids, extract_contacts
-- Jobs seen in searches by month, and how many were applied to and led to a contact.
WITH listed AS (
    SELECT usr_id, search_datetime, try_cast(trim(unnest(string_split(jobids, ',')), E' \t\r\n') AS BIGINT) AS job
    FROM _job_searches_without_ids WHERE usr_id IS NOT NULL AND search_datetime IS NOT NULL
),
seen AS (SELECT usr_id, job, min(search_datetime) AS seen_at FROM listed WHERE job IS NOT NULL GROUP BY ALL),
applied AS (
    SELECT s.*, (SELECT min(DT_ENVO_CRRO) FROM applications a
                 WHERE a.ID_USRO = s.usr_id AND a.ID_VAGA = s.job AND a.DT_ENVO_CRRO >= s.seen_at) AS applied_at
    FROM seen s
),
reached AS (
    SELECT a.*, applied_at IS NOT NULL AND EXISTS (
        SELECT 1 FROM extract_contacts c
        WHERE c.usr_id = a.usr_id AND c.vag_id = a.job AND c.contact_date >= a.applied_at::DATE) AS contacted
    FROM applied a
)
SELECT year(seen_at)::INTEGER AS year, month(seen_at)::INTEGER AS month, count(*) AS seen, count(applied_at) AS applied,
       count(*) FILTER (contacted) AS contacted, count(applied_at) / count(*) AS apply_rate,
       count(*) FILTER (contacted) / nullif(count(applied_at), 0) AS contact_rate,
       median(date_diff('microsecond', seen_at, applied_at)) / 3600000000 AS median_hours
FROM reached GROUP BY 1, 2
