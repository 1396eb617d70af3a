-- The report window: October 2023 to March 2024 and October 2022 to March 2023.
SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
UNION
SELECT CAST(d AS DATE) FROM generate_series(TIMESTAMP '2022-10-01', TIMESTAMP '2023-03-31', INTERVAL 1 DAY) g(d)
