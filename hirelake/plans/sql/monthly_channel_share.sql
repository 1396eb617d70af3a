-- uses: report_applies
-- Share of each month's applications by report channel, with labels and the YoY split.
WITH s AS (
    SELECT year, month, coalesce(report_channel, 'Indefinido') AS category, sum(applies)::BIGINT AS stats
    FROM report_applies GROUP BY ALL
), t AS (
    SELECT *, (sum(stats) OVER (PARTITION BY year, month))::BIGINT AS total FROM s
), u AS (
    SELECT *, CASE WHEN total = 0 THEN NULL ELSE stats / total END AS share FROM t
)
SELECT year, month,
    (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[month] AS month_label,
    (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[month] || '/' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS month_year,
    CASE WHEN year * 12 + month BETWEEN 2023 * 12 + 10 AND 2024 * 12 + 3 THEN 'Atual' ELSE 'YoY' END AS period,
    category, stats, share,
    CASE WHEN share >= 0.03 THEN regexp_replace(printf('%.1f', round_even(100.0 * stats / total, 1)), '\.0$', '') || '%' END AS share_label,
    CASE WHEN share >= 0.03 THEN
        CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T'
             WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G'
             WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M'
             WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K'
             ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END END AS stats_label,
    total,
    CASE WHEN total >= 1e12 THEN printf('%.1f', round_even(total / 1e12, 1)) || 'T'
         WHEN total >= 1e9 THEN printf('%.1f', round_even(total / 1e9, 1)) || 'G'
         WHEN total >= 1e6 THEN printf('%.1f', round_even(total / 1e6, 1)) || 'M'
         WHEN total >= 1e3 THEN printf('%.1f', round_even(total / 1e3, 1)) || 'K'
         ELSE printf('%.1f', round_even(total::DOUBLE, 1)) END AS total_label
FROM u
