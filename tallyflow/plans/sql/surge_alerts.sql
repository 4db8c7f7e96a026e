-- Runs of minutes in which a source brings far more rows than in the hour before.
WITH a AS (
  SELECT 'socket' AS source, ts FROM line_feed UNION ALL SELECT 'envelope', ts FROM flume_events
  UNION ALL SELECT 'queue', ts FROM amqp_deliveries),
c AS (SELECT source, epoch_us(ts) // 60000000 AS k, count(*) AS n FROM a GROUP BY ALL),
u AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY source ORDER BY k RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / 60.0 AS usual,
         min(k) OVER (PARTITION BY source) AS first
  FROM c),
s AS (
  SELECT *, k - row_number() OVER (PARTITION BY source ORDER BY k) AS run
  FROM u WHERE k >= first + 60 AND n > 10 + 3 * usual)
SELECT source, make_timestamp(min(k) * 60000000) AS surge_start, make_timestamp((max(k) + 1) * 60000000) AS surge_end,
       sum(n)::BIGINT AS messages, max(n) AS peak, arg_min(usual, k)::DOUBLE AS usual_per_minute
FROM s GROUP BY source, run
