-- Running total per socket-feed word at every one-second interval in which it occurs.
SELECT batch_end, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_end))::BIGINT AS total
FROM (SELECT make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS batch_end, word, count(*) AS n
      FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2) c
