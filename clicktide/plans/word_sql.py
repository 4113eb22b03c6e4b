"""Reference SQL (DuckDB dialect) for the batch word-count and queue jobs.

Tokenizing is restated here from its rules: split at every separator after removing trailing
separators; an empty line is one empty token and a non-empty line of separators has none.
"""

# Tokens of the socket feed with their position in the line (DuckDB lists are 1-based).
_SOCKET_TOKENS = """
lines AS (
    SELECT line_id, epoch_us(arrival) // 1000 AS arrival_ms, value,
           CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM text_lines WHERE feed = 'socket' AND value IS NOT NULL
),
tokens AS (
    SELECT line_id, arrival_ms, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS token
    FROM lines, range(1, len(toks) + 1) AS r(p)
)"""

_RECEIVER_TOKENS = """
lines AS (
    SELECT line_id, epoch_us(arrival) // 1000 AS arrival_ms, value,
           CASE WHEN value = '' THEN [''] WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS toks
    FROM text_lines WHERE feed = 'receiver' AND value IS NOT NULL
),
tokens AS (
    SELECT line_id, arrival_ms, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS token
    FROM lines, range(1, len(toks) + 1) AS r(p)
)"""

TOKENIZE_SPACE_SQL = "WITH " + _SOCKET_TOKENS + " SELECT line_id, pos, token FROM tokens"

TOKENIZE_TAB_SQL = "WITH " + _RECEIVER_TOKENS + " SELECT line_id, pos, token FROM tokens"

WORD_COUNT_PER_BATCH_SQL = "WITH " + _SOCKET_TOKENS + """
SELECT (arrival_ms // 3000) * 3000 AS batch_start_ms, token AS word, count(*) AS n
FROM tokens GROUP BY ALL"""

WORD_COUNT_TOTAL_SQL = "WITH " + _SOCKET_TOKENS + """
SELECT token AS word, count(*) AS n FROM tokens GROUP BY ALL"""

SORTED_WORD_COUNT_PER_BATCH_SQL = "WITH " + _RECEIVER_TOKENS + """
SELECT batch_start_ms, word, n,
       CAST(row_number() OVER (PARTITION BY batch_start_ms ORDER BY word)
            AS INTEGER) AS pos
FROM (SELECT (arrival_ms // 3000) * 3000 AS batch_start_ms, token AS word, count(*) AS n
      FROM tokens GROUP BY ALL)"""

RUNNING_WORD_COUNT_PER_BATCH_SQL = "WITH " + _SOCKET_TOKENS + """,
batches AS (
    SELECT DISTINCT (epoch_us(arrival) // 1000 // 3000) * 3000 AS batch_start_ms
    FROM text_lines WHERE feed = 'socket'
),
per_batch AS (
    SELECT (arrival_ms // 3000) * 3000 AS b, token AS word, count(*) AS c FROM tokens GROUP BY ALL
)
SELECT batches.batch_start_ms, word, sum(c) AS n
FROM batches JOIN per_batch ON b <= batches.batch_start_ms
GROUP BY ALL"""

WORD_COUNT_SLIDING_SQL = "WITH " + _SOCKET_TOKENS + """
SELECT (arrival_ms // 3000 + i) * 3000 AS window_end_ms, token AS word, count(*) AS n
FROM tokens, range(1, 3) AS r(i) GROUP BY ALL"""

TOP_WORDS_SLIDING_SQL = "WITH " + _SOCKET_TOKENS + """
SELECT window_end_ms, rnk, word, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms
                                      ORDER BY n DESC, word) AS INTEGER) AS rnk
    FROM (SELECT (arrival_ms // 3000 + i) * 3000 AS window_end_ms, token AS word, count(*) AS n
          FROM tokens, range(1, 3) AS r(i) GROUP BY ALL))
WHERE rnk <= 10"""

TEXT_FEED_QUALITY_SQL = """
WITH lines AS (
    SELECT strftime(arrival, '%Y-%m-%d') AS day, feed, value,
           CASE WHEN feed = 'socket' THEN ' ' ELSE chr(9) END AS sep
    FROM text_lines
)
SELECT day, feed, count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL) AS null_lines,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE value <> '' AND rtrim(value, sep) = '') AS blank_lines,
       sum(CASE WHEN value IS NULL THEN 0 WHEN value = '' THEN 1
                WHEN rtrim(value, sep) = '' THEN 0
                ELSE len(string_split(rtrim(value, sep), sep)) END)::BIGINT AS tokens,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM lines GROUP BY ALL"""

RECORD_WORD_COUNT_SQL = """
WITH recs AS (
    SELECT partition, "offset", any_value(value) AS value, any_value("timestamp") AS ts
    FROM word_log GROUP BY partition, "offset"
),
lines AS (
    SELECT epoch_us(ts) // 1000 AS arrival_ms, decode(value) AS v FROM recs WHERE value IS NOT NULL
),
toks AS (
    SELECT arrival_ms, CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(v, ' '), ' ') END AS t
    FROM lines
)
SELECT (arrival_ms // 3000) * 3000 AS batch_start_ms, t[p] AS word, count(*) AS n
FROM toks, range(1, len(t) + 1) AS r(p) GROUP BY ALL"""

_QUEUE = """
q AS (
    SELECT (epoch_us(enqueued_at) // 1000 // 3000) * 3000 AS batch_start_ms, dataset_id, value
    FROM queued_values
)"""

QUEUE_VALUE_COUNT_PER_BATCH_SQL = "WITH " + _QUEUE + """
SELECT batch_start_ms, value, count(*) AS n FROM q GROUP BY ALL"""

QUEUE_VALUE_TOTALS_SQL = "WITH " + _QUEUE + """
SELECT value, count(*) AS n, count(DISTINCT dataset_id) AS datasets FROM q GROUP BY ALL"""

QUEUE_DRAIN_BATCHES_SQL = "WITH " + _QUEUE + """
SELECT batch_start_ms, count(DISTINCT dataset_id) AS datasets, count(*) AS rows,
       min(dataset_id) AS first_dataset_id, max(dataset_id) AS last_dataset_id
FROM q GROUP BY ALL"""
