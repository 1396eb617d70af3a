-- uses: extract_applies, origin_channels
-- Applications of every day with report channel, plan tier and device channel.
SELECT a.*, o.report_channel,
    CASE
        WHEN lower(a.user_plan) IS NULL OR strpos(lower(a.user_plan), 'none') > 0 THEN 'Não Consta'
        WHEN strpos(lower(a.user_plan), 'limitad') > 0 THEN 'Gratuito'
        WHEN a.user_plan_price > 0 AND strpos(lower(a.user_plan), 'basic') > 0 THEN 'Pro Básico'
        WHEN a.user_plan_price > 0 AND strpos(lower(a.user_plan), 'pro+') > 0 THEN 'Pro+'
        WHEN a.user_plan_price > 0 AND strpos(lower(a.user_plan), 'upgrade') > 0 THEN 'Pro'
        WHEN a.user_plan_price > 0 THEN 'Pagantes (antigo)'
        WHEN a.user_plan_price = 0 THEN 'Gratuito (antigo)'
        ELSE 'Não Consta' END AS subscription,
    d.apply_device_channel
FROM extract_applies a
LEFT JOIN origin_channels o ON o.ID_ORGM_ENVO_CRRO = a.ID_ORGM_ENVO_CRRO
LEFT JOIN devices d ON d.ID_ORGM_ENVO_CRRO = a.ID_ORGM_ENVO_CRRO AND d.ID_DSPO_ENVO_CRRO = a.ID_DSPO_ENVO_CRRO
