-- Day type of every date of the date dimension: weekend first, then holiday.
SELECT data AS "date", year(data)::INTEGER AS year, month(data)::INTEGER AS month, strftime(data, '%d') AS day,
    CASE WHEN dayofweek(data) IN (0, 6) THEN 'Fim de Semana'
         WHEN data IN ('2022-10-12', '2022-11-02', '2022-11-15', '2022-12-25', '2023-01-01', '2023-02-20',
                       '2023-02-21', '2023-04-07', '2023-04-21', '2023-05-01', '2023-06-08', '2023-09-07',
                       '2023-10-12', '2023-11-02', '2023-11-15', '2023-12-25', '2024-01-01', '2024-02-12',
                       '2024-02-13', '2024-03-29') THEN 'Feriado'
         ELSE 'Dia Útil' END AS day_type
FROM date_dim WHERE data IS NOT NULL
