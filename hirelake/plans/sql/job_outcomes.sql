-- uses: extract_job_postings, extract_active_jobs, extract_contacts
-- Each posted job with what happened to it from its first posting on.
WITH jobs AS (
    SELECT vag_id, min(job_posting_date) AS first_date,
           arg_min(organizacao_inclusao, (job_posting_date, encode(organizacao_inclusao))) AS organizacao_inclusao
    FROM extract_job_postings GROUP BY 1
),
live AS (
    SELECT vag_id, count(DISTINCT job_active_date) AS live_days
    FROM jobs JOIN extract_active_jobs a USING (vag_id) WHERE a.job_active_date >= first_date GROUP BY 1
),
applies AS (
    SELECT vag_id, count(DISTINCT ID_ENVO_CRRO) AS applies, count(DISTINCT ID_USRO) AS applicants,
           count(DISTINCT ID_ENVO_CRRO) FILTER (score >= 0.75 AND NOT isnan(score)) AS qualified,
           min(DT_ENVO_CRRO::DATE) AS first_apply
    FROM jobs JOIN applications ON ID_VAGA = vag_id WHERE DT_ENVO_CRRO::DATE >= first_date GROUP BY 1
),
contacts AS (
    SELECT vag_id, count(*) AS contacts, min(contact_date) AS first_contact
    FROM jobs JOIN extract_contacts c USING (vag_id) WHERE c.contact_date >= first_date GROUP BY 1
)
SELECT vag_id, organizacao_inclusao, first_date, coalesce(live_days, 0) AS live_days, coalesce(applies, 0) AS applies,
       coalesce(applicants, 0) AS applicants, coalesce(qualified, 0) AS qualified, coalesce(contacts, 0) AS contacts,
       date_diff('day', first_date, first_apply)::INTEGER AS days_to_apply,
       date_diff('day', first_date, first_contact)::INTEGER AS days_to_contact
FROM jobs LEFT JOIN live USING (vag_id) LEFT JOIN applies USING (vag_id) LEFT JOIN contacts USING (vag_id)
