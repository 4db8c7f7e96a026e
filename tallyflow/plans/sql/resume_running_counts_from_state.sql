-- Running totals per ten-second interval, continuing from the saved word totals.
SELECT c.batch_end, c.word,
       (coalesce(s.total, 0) + sum(c.n) OVER (PARTITION BY c.word ORDER BY c.batch_end))::BIGINT AS total
FROM (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*) AS n
      FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2) c
LEFT JOIN word_state s ON s.word = c.word
