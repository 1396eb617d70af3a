-- uses: _report_calendar
-- Names, labels and sort orders of the months of the report window.
WITH months AS (
    SELECT DISTINCT year(data)::INTEGER AS year, month(data)::INTEGER AS month
    FROM date_dim WHERE data IN (SELECT d FROM _report_calendar)
), named AS (
    SELECT *, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
               'Novembro', 'Dezembro'][month] AS month_name,
           min(12 * year + month) OVER (PARTITION BY month) AS first_seen
    FROM months
)
SELECT year, month, left(month_name, 3) AS month_label, month_name,
       left(month_name, 3) || '/' || lpad((year % 100)::VARCHAR, 2, '0') AS month_year,
       dense_rank() OVER (ORDER BY first_seen)::INTEGER AS month_order,
       row_number() OVER (ORDER BY year, month)::INTEGER AS month_year_order
FROM named
