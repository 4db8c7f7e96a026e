-- Word counts of the socket feed per 30-second window ending every 10 seconds.
SELECT batch_end + INTERVAL 10 SECOND * i AS window_end, word, sum(total)::BIGINT AS total
FROM (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*) AS total
      FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2) c,
     range(3) r(i)
GROUP BY 1, 2
