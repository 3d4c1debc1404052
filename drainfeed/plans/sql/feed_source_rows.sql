-- uses: feed_candidates
SELECT * EXCLUDE (site_oi, preference)
FROM feed_candidates
WHERE site_oi = 58
QUALIFY preference = min(preference) OVER (PARTITION BY inspectionid)
