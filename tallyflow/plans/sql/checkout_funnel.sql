-- Logins per hour that reached each step of the way to the checkout within an hour.
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, delivery_id) AS n
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'),
r AS (
  SELECT delivery_id, ts, string_split(body, ' ')[2] AS path, string_split(body, ' ')[3] AS user_id
  FROM m WHERE (message_id IS NULL OR n = 1) AND len(string_split(body, ' ')) >= 3),
s AS (
  SELECT l.delivery_id, l.ts,
    (SELECT min(a.ts) FROM r a WHERE a.user_id = l.user_id AND a.path = '/search' AND a.ts > l.ts) AS t2, l.user_id
  FROM r l WHERE path = '/login'),
c AS (SELECT *, (SELECT min(a.ts) FROM r a WHERE a.user_id = s.user_id AND a.path = '/cart' AND a.ts > t2) AS t3 FROM s),
o AS (SELECT *, (SELECT min(a.ts) FROM r a WHERE a.user_id = c.user_id AND a.path = '/checkout' AND a.ts > t3) AS t4 FROM c)
SELECT time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS batch_end, step::INTEGER AS step,
       count(*) FILTER (step = 1 OR [t2, t3, t4][step - 1] <= ts + INTERVAL 1 HOUR) AS logins
FROM o, (VALUES (1), (2), (3), (4)) AS k(step) GROUP BY 1, 2
