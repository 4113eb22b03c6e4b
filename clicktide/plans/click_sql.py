"""Reference SQL (DuckDB dialect) for the batch click jobs.

Each constant states, independently of the Spark plans, what one job returns over the stored
tables registered as views under their table names.  The test suite runs these statements in
DuckDB and compares them with the Spark results.  They share one definition of a valid click
(``VALID_CLICKS``), written from the click-line rules rather than from the Spark code.
"""

# Distinct records of ad_log, each classified as a valid click or by its reject reason.
CLASSIFIED_RECORDS = """
recs AS (
    SELECT partition, "offset", any_value(value) AS value, any_value("timestamp") AS ts,
           count(*) AS copies
    FROM ad_log GROUP BY partition, "offset"
),
decoded AS (
    SELECT *, epoch_us(ts) // 1000 AS arrival_ms, try(decode(value)) AS s FROM recs
),
split AS (
    SELECT *, string_split(rtrim(s, ','), ',') AS f FROM decoded
),
classified AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN s IS NULL THEN 'encoding'
        WHEN len(f) < 5 THEN 'fields'
        WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+')
                 AND try_cast(f[1] AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999,
                 false) THEN 'ts'
    END AS reason
    FROM split
)"""

VALID_CLICKS = CLASSIFIED_RECORDS + """,
clicks AS (
    SELECT partition, "offset", arrival_ms, CAST(f[1] AS BIGINT) AS ts_ms,
           f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id,
           strftime(epoch_ms(CAST(f[1] AS BIGINT)), '%Y-%m-%d') AS day,
           strftime(epoch_ms(CAST(f[1] AS BIGINT)), '%I:%M') AS minute,
           strftime(epoch_ms(arrival_ms), '%Y-%m-%d') AS arrival_day
    FROM classified WHERE reason IS NULL
)"""

CLICK_LOG_PARSE_SQL = "WITH " + VALID_CLICKS + """
SELECT partition, "offset", ts_ms, epoch_ms(ts_ms) AS event_time, day, minute,
       area, city, user_id, ad_id
FROM clicks"""

CLICK_LOG_REJECTS_SQL = "WITH " + CLASSIFIED_RECORDS + """
SELECT partition, "offset", s AS value, reason FROM classified WHERE reason IS NOT NULL"""

CLICK_LOG_QUALITY_SQL = "WITH " + CLASSIFIED_RECORDS + """
SELECT (arrival_ms // 3600000) * 3600000 AS hour_start_ms, coalesce(reason, 'valid') AS reason,
       count(*) AS records
FROM classified GROUP BY ALL"""

KAFKA_PAYLOAD_EXTRACT_SQL = "SELECT decode(value) AS value FROM ad_log"

CLICK_TOTALS_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL"""

TOP_ADS_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, rnk, ad_id, clicks FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id)
                   AS INTEGER) AS rnk
    FROM (SELECT day, area, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL))
WHERE rnk <= 3"""

TOP_ADS_NESTED_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, list({'ad_id': ad_id, 'clicks': clicks} ORDER BY rnk) AS ads FROM (
    SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) AS rnk
    FROM (SELECT day, area, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL))
WHERE rnk <= 3 GROUP BY day, area"""

TOP_ADS_PRINTED_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area,
       '(' || day || '_' || area || ',List('
       || string_agg('(' || ad_id || ',' || clicks || ')', ',' ORDER BY rnk) || '))' AS line
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) AS rnk
    FROM (SELECT day, area, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL))
WHERE rnk <= 3 GROUP BY day, area"""

TOP_ADS_PER_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, rnk, ad_id, clicks, share FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, ad_id) AS INTEGER)
               AS rnk,
           clicks / sum(clicks) OVER (PARTITION BY day) AS share
    FROM (SELECT day, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL))
WHERE rnk <= 10"""

CLICKS_PER_AREA_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, count(*) AS clicks, count(DISTINCT ad_id) AS ads FROM clicks GROUP BY ALL"""

CLICKS_PER_CITY_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, city, clicks, clicks / sum(clicks) OVER (PARTITION BY day, area) AS share
FROM (SELECT day, area, city, count(*) AS clicks FROM clicks GROUP BY ALL)"""

DISTINCT_USERS_PER_AD_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks GROUP BY ALL"""

CLICK_HOURLY_PROFILE_SQL = "WITH " + VALID_CLICKS + """
SELECT area, CAST(hour(epoch_ms(ts_ms)) AS INTEGER) AS hour, count(*) AS clicks,
       count(DISTINCT day) AS days
FROM clicks GROUP BY ALL"""

LATE_CLICK_REPORT_SQL = "WITH " + VALID_CLICKS + """
SELECT arrival_day, day AS event_day, count(*) AS clicks, max(arrival_ms - ts_ms) AS max_lag_ms
FROM clicks GROUP BY ALL"""

CLICKS_PER_BATCH_SQL = "WITH " + VALID_CLICKS + """
SELECT (arrival_ms // 3000) * 3000 AS batch_start_ms, day, area, ad_id, count(*) AS clicks
FROM clicks GROUP BY ALL"""

AD_LOG_DUPLICATE_REPORT_SQL = """
WITH recs AS (
    SELECT partition, "offset", any_value(value) AS value,
           strftime(any_value("timestamp"), '%Y-%m-%d') AS day, count(*) AS copies
    FROM ad_log GROUP BY partition, "offset"
),
flagged AS (
    SELECT *, value IS NOT NULL AND row_number() OVER (
        PARTITION BY value ORDER BY partition, "offset") > 1 AS resent
    FROM recs
)
SELECT day, sum(copies)::BIGINT AS rows, count(*) AS records,
       (sum(copies) - count(*))::BIGINT AS reread_rows,
       count(*) FILTER (WHERE resent) AS resent_records
FROM flagged GROUP BY day"""

# The newest arrival of any record decides the snapshot: the end of its six-second refresh.
_LAST_HOUR = """,
bounds AS (
    SELECT ((max(epoch_us("timestamp") // 1000) // 6000) + 1) * 6000 AS as_of FROM ad_log
)"""

CLICK_TREND_LAST_HOUR_SQL = "WITH " + VALID_CLICKS + _LAST_HOUR + """
SELECT ad_id, minute, count(*) AS clicks
FROM clicks, bounds
WHERE arrival_ms >= as_of - 3600000 AND arrival_ms < as_of
GROUP BY ALL"""

CLICK_TREND_24H_SQL = "WITH " + VALID_CLICKS + _LAST_HOUR + """
SELECT ad_id, strftime(epoch_ms(ts_ms), '%H:%M') AS minute, count(*) AS clicks
FROM clicks, bounds
WHERE arrival_ms >= as_of - 3600000 AND arrival_ms < as_of
GROUP BY ALL"""

CLICK_TREND_EVENT_CLOCK_SQL = "WITH " + VALID_CLICKS + """,
bounds AS (SELECT ((max(ts_ms) // 6000) + 1) * 6000 AS as_of FROM clicks)
SELECT ad_id, minute, count(*) AS clicks
FROM clicks, bounds
WHERE ts_ms >= as_of - 3600000 AND ts_ms < as_of
GROUP BY ALL"""

CLICK_PANES_SQL = "WITH " + VALID_CLICKS + """
SELECT (arrival_ms // 6000 + 1) * 6000 AS pane_end_ms, ad_id, minute, count(*) AS clicks
FROM clicks GROUP BY ALL"""

CLICK_TREND_HISTORY_SQL = "WITH " + VALID_CLICKS + """
SELECT (arrival_ms // 6000 + i) * 6000 AS window_end_ms, ad_id, minute, count(*) AS clicks
FROM clicks, range(1, 601) AS r(i)
GROUP BY ALL"""

# Brute force: every batch joined with every earlier per-batch count.  Exact but quadratic;
# meant for small tables.
TOP_ADS_HISTORY_SQL = "WITH " + VALID_CLICKS + """,
per_batch AS (
    SELECT (arrival_ms // 3000) * 3000 AS b, day, area, ad_id, count(*) AS c
    FROM clicks GROUP BY ALL
),
batches AS (
    SELECT DISTINCT (epoch_us("timestamp") // 1000 // 3000) * 3000 AS batch_start_ms FROM ad_log
),
running AS (
    SELECT batch_start_ms, day, area, ad_id, sum(c) AS clicks
    FROM batches JOIN per_batch ON b <= batch_start_ms GROUP BY ALL
)
SELECT batch_start_ms, day, area, rnk, ad_id, clicks FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_start_ms, day, area
                                      ORDER BY clicks DESC, ad_id) AS INTEGER) AS rnk
    FROM running)
WHERE rnk <= 3"""

TOP_CITIES_PER_AREA_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, area, rnk, city, clicks FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, city)
                   AS INTEGER) AS rnk
    FROM (SELECT day, area, city, count(*) AS clicks FROM clicks GROUP BY ALL))
WHERE rnk <= 3"""

HEAVY_USERS_PER_DAY_SQL = "WITH " + VALID_CLICKS + """
SELECT day, user_id, clicks, clicks / day_clicks AS share FROM (
    SELECT day, user_id, count(*) AS clicks,
           sum(count(*)) OVER (PARTITION BY day) AS day_clicks
    FROM clicks GROUP BY day, user_id)
WHERE clicks > day_clicks * 0.005"""
