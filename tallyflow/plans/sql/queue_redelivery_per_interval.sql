-- Redeliveries of the request queue per ten seconds and their delays.
WITH m AS (
  SELECT *, first_value(ts) OVER w AS first_ts, first_value(delivery_id) OVER w AS first_id
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'
  WINDOW w AS (PARTITION BY message_id ORDER BY ts, delivery_id)),
d AS (
  SELECT ts, redelivered, CASE WHEN redelivered AND message_id IS NOT NULL AND delivery_id <> first_id
                               THEN (epoch_us(ts) - epoch_us(first_ts)) / 1e6 END AS delay
  FROM m)
SELECT time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS batch_end, count(*) AS deliveries,
       count(*) FILTER (redelivered) AS redeliveries, count(delay) AS matched,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY 1
