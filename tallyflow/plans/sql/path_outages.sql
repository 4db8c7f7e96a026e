WITH first AS (
  SELECT delivery_id, ts, string_split(body, ' ') AS p FROM amqp_deliveries
  WHERE vhost = '/' AND queue = 'request_q'
  QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY message_id ORDER BY ts, delivery_id) = 1),
r AS (SELECT delivery_id, ts, p[2] AS path, p[3] AS user_id, p[4][1] = '5' AS failed FROM first
      WHERE regexp_full_match(p[4], '[0-9]{3}')),
n AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY path, failed ORDER BY ts, delivery_id) AS run,
             min(CASE WHEN NOT failed THEN ts END) OVER (
               PARTITION BY path ORDER BY ts, delivery_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
      FROM r WINDOW w AS (PARTITION BY path ORDER BY ts, delivery_id))
SELECT arg_min(delivery_id, (ts, delivery_id)) AS first_id, min(ts) AS started_at, path,
       min(next_success) AS recovered_at, count(*) AS failures, count(DISTINCT user_id) AS users
FROM n WHERE failed GROUP BY path, run HAVING count(*) >= 3
