-- uses: report_applies
-- Share of all applications in the report window by report channel; labels not masked.
WITH s AS (
    SELECT coalesce(report_channel, 'Indefinido') AS category, sum(applies)::BIGINT AS stats FROM report_applies GROUP BY ALL
), t AS (SELECT *, (sum(stats) OVER ())::BIGINT AS total FROM s),
u AS (SELECT *, CASE WHEN total = 0 THEN NULL ELSE stats / total END AS share FROM t)
SELECT category, stats, share,
    regexp_replace(printf('%.1f', round_even(100.0 * stats / total, 1)), '\.0$', '') || '%' AS share_label,
    CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T' WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G' WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M' WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END AS stats_label, total, CASE WHEN total >= 1e12 THEN printf('%.1f', round_even(total / 1e12, 1)) || 'T' WHEN total >= 1e9 THEN printf('%.1f', round_even(total / 1e9, 1)) || 'G' WHEN total >= 1e6 THEN printf('%.1f', round_even(total / 1e6, 1)) || 'M' WHEN total >= 1e3 THEN printf('%.1f', round_even(total / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(total::DOUBLE, 1)) END AS total_label
FROM u
