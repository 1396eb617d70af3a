-- uses: enrich_contacts, enrich_applies
-- Contacts with the latest application by the same candidate to the same job on or before the contact day.
WITH pairs AS (
    SELECT c.f_contatos_id, c.usr_id, c.vag_id, c.emp_id, c.contact_date, c.origem, c.subscription,
           a.ID_ENVO_CRRO, a.apply_date, a.report_channel, c.year, c.month, c.day,
           row_number() OVER (PARTITION BY c.f_contatos_id ORDER BY a.apply_datetime DESC, a.ID_ENVO_CRRO DESC) AS rn
    FROM enrich_contacts c
    JOIN enrich_applies a ON a.usr_id = c.usr_id AND a.vag_id = c.vag_id AND a.apply_date <= c.contact_date
)
SELECT f_contatos_id, usr_id, vag_id, emp_id, contact_date, origem, subscription, ID_ENVO_CRRO, apply_date,
       report_channel, year, month, day
FROM pairs WHERE rn = 1
