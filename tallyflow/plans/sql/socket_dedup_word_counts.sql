-- Ten-second word counts of the socket feed, each line_id counted once.
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM (SELECT DISTINCT ON (line_id) line_id, ts, line FROM line_feed) d) t
GROUP BY 1, 2
