-- Word counts per sender and ten-second interval of the socket feed.
SELECT sender, make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
FROM (SELECT sender, ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t
GROUP BY 1, 2, 3
