-- Report channel of every application origin, in two ordered stages.
WITH s1 AS (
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
SELECT ID_ORGM_ENVO_CRRO, channel,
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
FROM s1
