-- Running total of every socket-feed word seen so far at every hour end.
WITH hourly AS (
  SELECT (epoch_us(ts) // 3600000000 + 1) * 3600 AS h, word, count(*) AS n
  FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2),
hours AS (SELECT unnest(generate_series(min(h), max(h), 3600)) AS h FROM hourly)
SELECT make_timestamp(hours.h * 1000000) AS batch_end, word, sum(n)::BIGINT AS total
FROM hours JOIN hourly ON hourly.h <= hours.h
GROUP BY 1, 2
