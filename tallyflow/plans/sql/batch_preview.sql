-- The ten most frequent words of each ten-second interval of the socket feed.
SELECT batch_end, word, total, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_end ORDER BY total DESC, word) AS rank
  FROM (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*)::BIGINT AS total
        FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2) c
) r WHERE rank <= 10
