-- Recruiter contacts dated through the date dimension, every day; no deduplication.
SELECT f.f_contatos_id, f.usr_id, f.vag_id, f.emp_id, f.recrutador_id, f.dim_tipo_contato_id, f.cur_id,
       d.data AS contact_date, year(d.data)::INTEGER AS year, month(d.data)::INTEGER AS month, day(d.data)::INTEGER AS day
FROM contact_facts f JOIN date_dim d ON d.dim_data_id = f.dim_data_contato_id
WHERE d.data IS NOT NULL
