-- Ten-second request-queue word counts, each message id counted at its first delivery.
WITH q AS (SELECT * FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'),
firsts AS (
  SELECT * FROM q WHERE message_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, delivery_id) AS rn
    FROM q WHERE message_id IS NOT NULL) x WHERE rn = 1)
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
FROM (SELECT ts, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END) AS word FROM firsts) t
GROUP BY 1, 2
