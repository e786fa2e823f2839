WITH visits AS (
    SELECT DISTINCT user_id, ts, page FROM activity WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT a.user_id, a.ts AS advert_ts, u.ts AS upgrade_ts
FROM (FROM visits WHERE page = 'Advert') a
LEFT JOIN (FROM visits WHERE page = 'ConfirmUpgrade') u
    ON a.user_id = u.user_id AND u.ts BETWEEN a.ts AND a.ts + 3600000
