"""Reference SQL (DuckDB dialect) for the typed-click jobs."""

# A typed click is encodable when all five fields are present and no text field holds a
# comma, a carriage return or a line feed.
_ENCODABLE = """
ts_ms IS NOT NULL AND area IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL
AND ad_id IS NOT NULL
AND NOT regexp_matches(area || city || user_id || ad_id, '[,\\r\\n]')"""

CLICK_LOG_ENCODE_SQL = f"""
SELECT click_id, value, value IS NOT NULL AS ok FROM (
    SELECT click_id, CASE WHEN {_ENCODABLE}
           THEN concat_ws(',', ts_ms, area, city, user_id, ad_id) END AS value
    FROM ad_clicks)"""

CLICK_FEED_PUBLISH_SQL = f"""
SELECT DISTINCT click_id, concat_ws(',', ts_ms, area, city, user_id, ad_id) AS value
FROM ad_clicks WHERE {_ENCODABLE}"""

CLICK_TIME_LABELS_SQL = """
SELECT click_id, ts_ms, epoch_ms(ts_ms) AS event_time,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS day,
       strftime(epoch_ms(ts_ms), '%I:%M') AS minute,
       strftime(epoch_ms(ts_ms), '%H:%M') AS minute24,
       area, city, user_id, ad_id
FROM ad_clicks"""
