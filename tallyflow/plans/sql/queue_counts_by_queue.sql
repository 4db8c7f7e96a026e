-- Ten-second word counts for every virtual host and queue of the broker log.
SELECT vhost, queue, make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
FROM (SELECT vhost, queue, ts, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END) AS word FROM amqp_deliveries) t
GROUP BY 1, 2, 3, 4
