-- Live jobs of each snapshot day with their inclusion source, entry date and activation date.
SELECT DISTINCT vag_id, organizacao_inclusao, dim_data_id_entrada, dim_data_id_ativacao, s.data AS job_active_date,
       e.data AS data_entrada, a.data AS data_ativacao,
       year(s.data)::INTEGER AS year, month(s.data)::INTEGER AS month, day(s.data)::INTEGER AS day
FROM active_job_facts f
JOIN date_dim s ON s.dim_data_id = f.dim_data_id_extracao AND s.data IS NOT NULL
LEFT JOIN date_dim e ON e.dim_data_id = f.dim_data_id_entrada
LEFT JOIN date_dim a ON a.dim_data_id = f.dim_data_id_ativacao
LEFT JOIN attendants t ON t.dim_atendente_id = f.dim_atendente_id
