-- Tier and paid flag of every user-plan record.
WITH p AS (
    SELECT ID_SJT_PLNO_ASSA_USRO, DS_PLNO AS user_plan,
           CASE WHEN isnan(VL_PLNO) THEN NULL ELSE VL_PLNO END AS user_plan_price,
           lower(DS_PLNO) AS nm
    FROM plans
), t AS (
    SELECT *, CASE
        WHEN nm IS NULL OR strpos(nm, 'none') > 0 THEN 'Não Consta'
        WHEN strpos(nm, 'limitad') > 0 THEN 'Gratuito'
        WHEN user_plan_price > 0 AND strpos(nm, 'basic') > 0 THEN 'Pro Básico'
        WHEN user_plan_price > 0 AND strpos(nm, 'pro+') > 0 THEN 'Pro+'
        WHEN user_plan_price > 0 AND strpos(nm, 'upgrade') > 0 THEN 'Pro'
        WHEN user_plan_price > 0 THEN 'Pagantes (antigo)'
        WHEN user_plan_price = 0 THEN 'Gratuito (antigo)'
        ELSE 'Não Consta' END AS subscription
    FROM p
)
SELECT ID_SJT_PLNO_ASSA_USRO, user_plan, user_plan_price, subscription,
       CASE WHEN subscription IN ('Pro', 'Pro+', 'Pro Básico', 'Pagantes (antigo)') THEN 1
            WHEN subscription IN ('Gratuito', 'Gratuito (antigo)') THEN 0 END::INTEGER AS fl_paid_user
FROM t
