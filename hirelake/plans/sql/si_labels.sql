-- uses: monthly_applies_volume
-- Compact label of every distinct monthly application total.
SELECT DISTINCT stats, CASE WHEN stats >= 1e12 THEN printf('%.1f', round_even(stats / 1e12, 1)) || 'T' WHEN stats >= 1e9 THEN printf('%.1f', round_even(stats / 1e9, 1)) || 'G' WHEN stats >= 1e6 THEN printf('%.1f', round_even(stats / 1e6, 1)) || 'M' WHEN stats >= 1e3 THEN printf('%.1f', round_even(stats / 1e3, 1)) || 'K' ELSE printf('%.1f', round_even(stats::DOUBLE, 1)) END AS stats_label FROM monthly_applies_volume
