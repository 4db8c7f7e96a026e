-- Sessions of request-queue users that end after 30 minutes without a request.
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, delivery_id) AS n
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'),
r AS (
  SELECT delivery_id, ts, string_split(body, ' ')[2] AS path, string_split(body, ' ')[3] AS user_id
  FROM m WHERE message_id IS NULL OR n = 1),
o AS (
  SELECT *, ts - lag(ts) OVER w < INTERVAL 30 MINUTE AS goes_on
  FROM r WHERE regexp_full_match(user_id, 'u[0-9]+') WINDOW w AS (PARTITION BY user_id ORDER BY ts, delivery_id)),
s AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, delivery_id) AS session
  FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       max({'ts': ts, 'id': delivery_id, 'path': path}).path AS last_path
FROM s GROUP BY user_id, session
