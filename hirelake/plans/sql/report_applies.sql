-- Applications and distinct applicants by channel, device, tier, quality band and day over
-- October 2023 to March 2024 and October 2022 to March 2023, with whole-day gap fill.
WITH cal AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
    UNION
    SELECT CAST(d AS DATE) FROM generate_series(TIMESTAMP '2022-10-01', TIMESTAMP '2023-03-31', INTERVAL 1 DAY) g(d)
), a AS (SELECT DISTINCT * FROM applications WHERE CAST(DT_ENVO_CRRO AS DATE) IN (SELECT d FROM cal)),
ch AS (
    SELECT ID_ORGM_ENVO_CRRO,
        CASE
            WHEN lower(channel) = '' THEN 'Outros'
            WHEN lower(channel) = 'auto-apply' THEN 'Auto-Apply'
            WHEN lower(CD_CNAL_ENVO_CRRO) = 'super-apply' THEN 'Super-Apply'
            WHEN regexp_matches(lower(channel), 'busca-de-vagas|caixa-de-busca-home-logada') THEN 'Busca de Vagas'
            WHEN regexp_matches(lower(channel), 'sugestao-de-vagas|app-recomendacao-vagas|app-sugestao-de-vagas|recomendacao-de-vagas') THEN 'Sugestão de Vagas'
            WHEN strpos(lower(channel), 'sugestao-delivery') > 0 THEN 'Sugestão Delivery'
            WHEN regexp_matches(lower(channel), 'avisos-e-buscas-salvas|aviso-delivery') THEN 'Aviso de Vagas'
            WHEN strpos(lower(channel), 'convite-candidato-compativel') > 0 THEN 'Push Notification'
            WHEN strpos(lower(channel), 'vagas-similares') > 0 THEN 'Vagas Similares'
            ELSE 'Outros' END AS report_channel
    FROM (
        SELECT ID_ORGM_ENVO_CRRO, CD_CNAL_ENVO_CRRO,
            CASE
                WHEN strpos(lower(CD_ORGM_ENVO_CRRO), 'sugestao') > 0 AND strpos(lower(CD_ORGM_ACSO), 'email') > 0 THEN 'sugestao-delivery'
                WHEN strpos(lower(CD_ORGM_ENVO_CRRO), 'aviso') > 0 AND strpos(lower(CD_ORGM_ACSO), 'email') > 0 THEN 'aviso-delivery'
                WHEN strpos(lower(CD_ORGM_ENVO_CRRO), 'aviso') > 0 AND CD_ORGM_ACSO IS NOT NULL
                     AND strpos(lower(CD_ORGM_ACSO), 'email') = 0 THEN 'avisos-e-buscas-salvas'
                WHEN strpos(lower(CD_ORGM_ENVO_CRRO), 'app-busca') > 0 THEN 'busca-de-vagas'
                ELSE CD_ORGM_ENVO_CRRO END AS channel
        FROM origins
    )
), rows AS (
    SELECT ch.report_channel, d.apply_device_channel,
        CASE
            WHEN lower(p.DS_PLNO) IS NULL OR strpos(lower(p.DS_PLNO), 'none') > 0 THEN 'Não Consta'
            WHEN strpos(lower(p.DS_PLNO), 'limitad') > 0 THEN 'Gratuito'
            WHEN pr > 0 AND strpos(lower(p.DS_PLNO), 'basic') > 0 THEN 'Pro Básico'
            WHEN pr > 0 AND strpos(lower(p.DS_PLNO), 'pro+') > 0 THEN 'Pro+'
            WHEN pr > 0 AND strpos(lower(p.DS_PLNO), 'upgrade') > 0 THEN 'Pro'
            WHEN pr > 0 THEN 'Pagantes (antigo)'
            WHEN pr = 0 THEN 'Gratuito (antigo)'
            ELSE 'Não Consta' END AS subscription,
        CASE WHEN sc >= 0.75 THEN 'Apply Altamente Qualificado'
             WHEN sc >= 0.65 THEN 'Apply Minimamente Qualificado'
             WHEN sc < 0.65 THEN 'Apply Não-Qualificado' END AS apply_quali,
        CAST(a.DT_ENVO_CRRO AS DATE) AS dt, a.ID_USRO AS usr_id
    FROM (SELECT *, CASE WHEN isnan(score) THEN NULL ELSE score END AS sc FROM a) a
    LEFT JOIN (SELECT *, CASE WHEN isnan(VL_PLNO) THEN NULL ELSE VL_PLNO END AS pr FROM plans) p
      ON p.ID_SJT_PLNO_ASSA_USRO = a.ID_SJT_PLNO_ASSA_USRO
    LEFT JOIN ch ON ch.ID_ORGM_ENVO_CRRO = a.ID_ORGM_ENVO_CRRO
    LEFT JOIN devices d ON d.ID_ORGM_ENVO_CRRO = a.ID_ORGM_ENVO_CRRO AND d.ID_DSPO_ENVO_CRRO = a.ID_DSPO_ENVO_CRRO
), agg AS (
    SELECT report_channel, apply_device_channel, subscription, apply_quali, dt,
           count(*) AS applies, count(DISTINCT struct_pack(u := usr_id)) AS ids
    FROM rows GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.report_channel, k.apply_device_channel, k.subscription, k.apply_quali, m.d, 0, 0
    FROM (SELECT DISTINCT report_channel, apply_device_channel, subscription, apply_quali FROM agg) k,
         (SELECT d FROM cal WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT report_channel, apply_device_channel, subscription, apply_quali,
       year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       applies::BIGINT AS applies, ids::BIGINT AS ids,
       CASE WHEN ids = 0 THEN 0.0 ELSE applies / ids END AS applies_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                        '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                        '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
