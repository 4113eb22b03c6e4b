"""Reference SQL (DuckDB dialect) for the jobs of ``clicktide.plans.behaviour``."""

from clicktide.plans.click_sql import VALID_CLICKS

AD_AREA_SHARE_TREND_SQL = "WITH " + VALID_CLICKS + """,
per_ad AS (
    SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, area, ad_id,
           count(*) AS clicks
    FROM clicks GROUP BY ALL
),
shares AS (
    SELECT *, clicks / sum(clicks) OVER (PARTITION BY hour_start_ms, area) AS share FROM per_ad
)
SELECT s.hour_start_ms, s.area, s.ad_id, s.clicks, s.share,
       CASE WHEN EXISTS (SELECT 1 FROM per_ad a WHERE a.area = s.area
                         AND a.hour_start_ms = s.hour_start_ms - 3600000)
            THEN coalesce(p.share, 0) END AS prev_share
FROM shares s LEFT JOIN shares p
  ON p.area = s.area AND p.ad_id = s.ad_id AND p.hour_start_ms = s.hour_start_ms - 3600000"""

USER_CLICK_SESSIONS_SQL = "WITH " + VALID_CLICKS + """,
marked AS (
    SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= 1800000
                   THEN 0 ELSE 1 END AS starts
    FROM clicks
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms, starts DESC
                                ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS clicks,
       count(DISTINCT ad_id) AS ads, count(DISTINCT area) AS areas
FROM numbered GROUP BY user_id, visit"""

ABUSE_FILTERED_CLICKS_SQL = "WITH " + VALID_CLICKS + """,
blocked AS (
    SELECT DISTINCT day, user_id FROM clicks GROUP BY day, user_id, ad_id HAVING count(*) > 5
)
SELECT c.day, c.ad_id, count(*) AS clicks, count(*) FILTER (b.user_id IS NULL) AS kept_clicks,
       count(DISTINCT b.user_id) AS blocked_users
FROM clicks c LEFT JOIN blocked b ON b.day = c.day AND b.user_id = c.user_id
GROUP BY c.day, c.ad_id"""

RELATED_ADS_SQL = "WITH " + VALID_CLICKS + """,
used AS (SELECT DISTINCT ad_id, user_id FROM clicks),
users AS (SELECT ad_id, count(*) AS users FROM used GROUP BY ad_id),
pairs AS (
    SELECT a.ad_id, b.ad_id AS related_ad_id, count(*) AS shared_users
    FROM used a JOIN used b ON a.user_id = b.user_id AND a.ad_id <> b.ad_id
    GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT p.*, shared_users / (u.users + r.users - shared_users) AS similarity
    FROM pairs p JOIN users u ON u.ad_id = p.ad_id JOIN users r ON r.ad_id = p.related_ad_id
)
SELECT ad_id, row_number() OVER (PARTITION BY ad_id ORDER BY similarity DESC, related_ad_id) AS rnk,
       related_ad_id, shared_users, similarity
FROM scored QUALIFY rnk <= 10"""
