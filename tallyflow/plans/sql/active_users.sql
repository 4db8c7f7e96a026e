-- After every minute, the request queue's users of the last ten minutes, hour and day.
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, delivery_id) AS n
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'),
r AS (
  SELECT DISTINCT epoch_us(ts) // 60000000 AS k, string_split(body, ' ')[3] AS user_id
  FROM m WHERE (message_id IS NULL OR n = 1) AND regexp_full_match(string_split(body, ' ')[3], 'u[0-9]+')),
e AS (SELECT unnest(range((SELECT min(k) FROM r), (SELECT max(k) FROM r) + 1500)) AS e)
SELECT make_timestamp(e * 60000000) AS batch_end, count(DISTINCT user_id) FILTER (k >= e - 10) AS active_10m,
       count(DISTINCT user_id) FILTER (k >= e - 60) AS active_1h, count(DISTINCT user_id) AS active_1d
FROM e JOIN r ON k >= e - 1440 AND k < e GROUP BY e
