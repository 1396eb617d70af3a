-- Jobs activated on each day by attendants of the allowed inclusion sources.
SELECT DISTINCT vag_id, emp_id, CAST(data_ativacao AS DATE) AS job_posting_date, organizacao_inclusao,
       year(data_ativacao)::INTEGER AS year, month(data_ativacao)::INTEGER AS month, day(data_ativacao)::INTEGER AS day
FROM posting_facts JOIN attendants USING (dim_atendente_id)
WHERE organizacao_inclusao IN ('Espontânea', 'Interna', 'API', 'Agregador', 'Convertida') AND data_ativacao IS NOT NULL
