-- Ten-second word counts of queue request_q on virtual host '/'.
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
FROM (SELECT ts, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END) AS word FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q') t
GROUP BY 1, 2
