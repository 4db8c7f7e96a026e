-- Envelopes per agent that lie too far behind the largest event time before them.
WITH e AS (
  SELECT ts, event_seq, headers['host'] AS host, headers['timestamp']::BIGINT AS event_ms
  FROM flume_events WHERE regexp_full_match(headers['timestamp'], '[0-9]{1,15}')),
b AS (
  SELECT host, max(event_ms) OVER (ORDER BY ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - event_ms AS behind
  FROM e)
SELECT host, m::INTEGER AS allowance_minutes, count(*) AS envelopes, count(*) FILTER (behind > m * 60000) AS dropped
FROM b, (VALUES (1), (10), (60), (180)) AS a(m) GROUP BY host, m
