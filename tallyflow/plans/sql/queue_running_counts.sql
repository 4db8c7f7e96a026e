-- Running total per request-queue word at every one-second interval in which it occurs.
SELECT batch_end, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_end))::BIGINT AS total
FROM (SELECT make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS batch_end, word, count(*) AS n
      FROM (SELECT ts, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END) AS word FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q') t
      GROUP BY 1, 2) c
