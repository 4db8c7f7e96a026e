-- Every socket-feed token with the end of its ten-second interval.
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed
