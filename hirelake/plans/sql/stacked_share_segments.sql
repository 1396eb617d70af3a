-- uses: monthly_channel_share
-- Segment positions of the stacked monthly channel-share bars, first category on top.
WITH r AS (
    SELECT year, month, category, share,
           sum(coalesce(share, 0)) OVER (PARTITION BY year, month ORDER BY category DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top
    FROM monthly_channel_share
)
SELECT year, month, category, share,
       CASE WHEN share IS NOT NULL THEN top - share END AS ymin,
       CASE WHEN share IS NOT NULL THEN top END AS ymax,
       CASE WHEN share IS NOT NULL THEN top - share / 2 END AS ymid
FROM r
