-- uses: report_service_health
-- Daily share of request hits per status class within each product channel.
WITH s AS (
    SELECT channel, year, month, day, coalesce(CAST(status_label AS VARCHAR), 'Indefinido') AS category, sum(status_hits)::BIGINT AS stats
    FROM report_service_health  GROUP BY ALL
), t AS (
    SELECT *, (sum(stats) OVER (PARTITION BY channel, year, month, day))::BIGINT AS total FROM s
), u AS (
    SELECT *, CASE WHEN total = 0 THEN NULL ELSE stats / total END AS share FROM t
)
SELECT channel, year, month, day,  category, stats, share,
    CASE WHEN share >= 0.03 THEN regexp_replace(printf('%.1f', round_even(100.0 * stats / total, 1)), '\.0$', '') || '%' END AS share_label,
    CASE WHEN share >= 0.03 THEN CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T' WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G' WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M' WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END END AS stats_label,
    (total)::BIGINT AS total,
    CASE WHEN total >= 1e12 THEN printf('%.1f', round_even(total / 1e12, 1)) || 'T' WHEN total >= 1e9 THEN printf('%.1f', round_even(total / 1e9, 1)) || 'G' WHEN total >= 1e6 THEN printf('%.1f', round_even(total / 1e6, 1)) || 'M' WHEN total >= 1e3 THEN printf('%.1f', round_even(total / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(total::DOUBLE, 1)) END AS total_label
FROM u
