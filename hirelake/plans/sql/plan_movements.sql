-- Users by plan tier in a month and in the one before, October 2022 to March 2024.
WITH months AS (
    SELECT m::DATE AS month_start, last_day(m::DATE) + TIME '23:59:59' AS instant
    FROM range(DATE '2022-09-01', DATE '2024-04-01', INTERVAL 1 MONTH) r(m)
),
valid AS (
    SELECT DISTINCT ON (ID_USRO, month_start) ID_USRO, ID_PLNO, month_start, instant
    FROM months JOIN subscriptions ON DT_INI_VGNA <= instant AND instant <= DT_FIM_VGNA
    ORDER BY ID_USRO, month_start, DT_INI_VGNA DESC, DT_FIM_VGNA DESC, ID_PLNO
),
named AS (
    SELECT DISTINCT ON (ID_USRO, month_start) ID_USRO, month_start, lower(nome) AS nm, valor
    FROM valid LEFT JOIN plan_history ON plano_id = ID_PLNO AND date_from <= instant AND instant <= date_to
    ORDER BY ID_USRO, month_start, date_from DESC NULLS LAST
),
tiers AS (
    SELECT ID_USRO, month_start, CASE
        WHEN nm IS NULL OR contains(nm, 'none') THEN 'Não Consta'
        WHEN contains(nm, 'limitad') THEN 'Gratuito'
        WHEN valor IS NULL OR isnan(valor) OR valor < 0 THEN 'Não Consta'
        WHEN valor = 0 THEN 'Gratuito (antigo)'
        WHEN contains(nm, 'basic') THEN 'Pro Básico'
        WHEN contains(nm, 'pro+') THEN 'Pro+'
        WHEN contains(nm, 'upgrade') THEN 'Pro'
        ELSE 'Pagantes (antigo)' END AS tier
    FROM named
),
before AS (SELECT ID_USRO, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, tier FROM tiers)
SELECT year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month, b.tier AS from_tier, t.tier AS to_tier,
       count(*) AS users
FROM tiers t FULL JOIN before b USING (ID_USRO, month_start)
WHERE month_start BETWEEN DATE '2022-10-01' AND DATE '2024-03-01'
GROUP BY ALL
