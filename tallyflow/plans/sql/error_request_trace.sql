-- Each error-queue message with the latest request of its user to its path.
WITH e AS (
  SELECT delivery_id, ts, string_split(body, ' ')[3] AS path, string_split(body, ' ')[4] AS user_id
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'error_q'),
r AS (
  SELECT delivery_id, ts, body, string_split(body, ' ')[2] AS path, string_split(body, ' ')[3] AS user_id
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'),
f AS (
  SELECT e.delivery_id AS error_id, max({'ts': r.ts, 'id': r.delivery_id, 'body': r.body}) AS latest
  FROM e JOIN r ON e.path = r.path AND e.user_id = r.user_id AND r.ts <= e.ts GROUP BY 1)
SELECT e.delivery_id AS error_id, e.ts AS error_ts, latest.id AS request_id, latest.ts AS request_ts,
       latest.body AS request
FROM e LEFT JOIN f ON f.error_id = e.delivery_id
