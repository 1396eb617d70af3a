-- uses: enrich_contacts
-- Scoped recruiter contacts by origin, tier and day over the year-over-year window, whole days filled.
WITH cal AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
    UNION
    SELECT CAST(d AS DATE) FROM generate_series(TIMESTAMP '2022-10-01', TIMESTAMP '2023-03-31', INTERVAL 1 DAY) g(d)
), rows AS (
    SELECT * FROM enrich_contacts
    WHERE contact_date IN (SELECT d FROM cal)
      AND (emp_id IS NULL OR emp_id NOT IN (5100001, 5100002))
      AND regexp_matches(descricao, 'Aba Contato - Deslogado|Agendamento de entrevista|Convite para vaga|Envio de mensagem|Impressão de curriculo|Marcação|Movimentação de Etapa|Visualização dos dados de contato')
), agg AS (
    SELECT origem, subscription, contact_date AS dt, count(*) AS contacts, count(DISTINCT struct_pack(u := usr_id)) AS ids
    FROM rows GROUP BY ALL
), filled AS (
    SELECT * FROM agg
    UNION ALL
    SELECT k.origem, k.subscription, m.d, 0, 0
    FROM (SELECT DISTINCT origem, subscription FROM agg) k, (SELECT d FROM cal WHERE d NOT IN (SELECT dt FROM agg)) m
)
SELECT origem, subscription, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month, strftime(dt, '%d') AS day,
       contacts::BIGINT AS contacts, ids::BIGINT AS ids, CASE WHEN ids = 0 THEN 0.0 ELSE contacts / ids END AS contacts_per_ids,
       CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Fim de Semana'
            WHEN dt IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                        '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                        '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                        '2024-02-13', '2024-03-29') THEN 'Feriado'
            ELSE 'Dia Útil' END AS day_type
FROM filled
