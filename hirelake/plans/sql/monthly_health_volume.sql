-- uses: report_service_health
-- Monthly request hits per product channel with compact labels.
WITH s AS (SELECT channel, year, month, sum(status_hits)::BIGINT AS stats FROM report_service_health GROUP BY ALL)
SELECT channel, year, month, (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[month] AS month_label, stats, CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T' WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G' WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M' WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END AS stats_label FROM s
