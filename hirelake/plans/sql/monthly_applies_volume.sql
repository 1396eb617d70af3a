-- uses: report_applies
-- Monthly application totals per report channel with labels and the YoY split.
WITH s AS (SELECT report_channel, year, month, sum(applies)::BIGINT AS stats FROM report_applies GROUP BY ALL)
SELECT report_channel, year, month, (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[month] AS month_label,
    (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[month] || '/' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS month_year, CASE WHEN year * 12 + month BETWEEN 2023 * 12 + 10 AND 2024 * 12 + 3 THEN 'Atual' ELSE 'YoY' END AS period,
    stats, CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T' WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G' WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M' WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END AS stats_label
FROM s
