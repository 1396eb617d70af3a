-- uses: extract_contacts, canonical_contact_types
-- Contacts with canonical type and the candidate's plan on the contact day.
WITH wanted AS (SELECT DISTINCT usr_id, contact_date FROM extract_contacts WHERE usr_id IS NOT NULL),
ev AS (
    SELECT e.ID_USRO, e.DT_CNTO, CAST(e.DT_CNTO AS DATE) AS d FROM contact_events e
    JOIN wanted w ON w.usr_id = e.ID_USRO AND w.contact_date = CAST(e.DT_CNTO AS DATE)
), m AS (
    SELECT ev.*, s.ID_PLNO, s.DT_INI_VGNA, p.ID_SJT_PLNO_ASSA_USRO, p.DS_PLNO, p.VL_PLNO
    FROM ev
    LEFT JOIN subscriptions s ON s.ID_USRO = ev.ID_USRO AND s.DT_INI_VGNA <= ev.DT_CNTO AND ev.DT_CNTO < s.DT_FIM_VGNA
    LEFT JOIN plans p ON p.ID_PLNO = s.ID_PLNO
), r AS (
    SELECT *, row_number() OVER (
        PARTITION BY ID_USRO, d
        ORDER BY DT_CNTO DESC, DT_INI_VGNA DESC NULLS LAST, ID_PLNO ASC NULLS LAST, ID_SJT_PLNO_ASSA_USRO ASC NULLS LAST
    ) AS rn FROM m
), best AS (
    SELECT ID_USRO, d, coalesce(lower(DS_PLNO), 'none') AS user_plan,
           CASE WHEN isnan(VL_PLNO) THEN NULL ELSE VL_PLNO END AS user_plan_price
    FROM r WHERE rn = 1
)
SELECT c.*, t.contact_type_id, t.descricao, t.origem, b.user_plan_price, b.user_plan,
    CASE
        WHEN b.ID_USRO IS NULL THEN NULL
        WHEN strpos(b.user_plan, 'none') > 0 THEN 'Não Consta'
        WHEN strpos(b.user_plan, 'limitad') > 0 THEN 'Gratuito'
        WHEN b.user_plan_price > 0 AND strpos(b.user_plan, 'basic') > 0 THEN 'Pro Básico'
        WHEN b.user_plan_price > 0 AND strpos(b.user_plan, 'pro+') > 0 THEN 'Pro+'
        WHEN b.user_plan_price > 0 AND strpos(b.user_plan, 'upgrade') > 0 THEN 'Pro'
        WHEN b.user_plan_price > 0 THEN 'Pagantes (antigo)'
        WHEN b.user_plan_price = 0 THEN 'Gratuito (antigo)'
        ELSE 'Não Consta' END AS subscription
FROM extract_contacts c
LEFT JOIN canonical_contact_types t ON t.dim_tipo_contato_id = c.dim_tipo_contato_id
LEFT JOIN best b ON b.ID_USRO = c.usr_id AND b.d = c.contact_date
