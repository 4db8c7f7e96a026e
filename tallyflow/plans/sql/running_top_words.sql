-- The ten words with the highest running totals after every minute of the socket feed.
WITH per AS (
  SELECT (epoch_us(ts) // 60000000 + 1) * 60 AS m, word, count(*) AS n
  FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2),
run AS (SELECT m, word, sum(n) OVER (PARTITION BY word ORDER BY m) AS total,
               lead(m) OVER (PARTITION BY word ORDER BY m) AS next_m FROM per),
lim AS (SELECT max(m) AS hi FROM per),
snap AS (SELECT unnest(generate_series(m, coalesce(next_m - 60, (SELECT hi FROM lim)), 60)) AS t, word, total FROM run)
SELECT make_timestamp(t * 1000000) AS batch_end, word, total::BIGINT AS total, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY total DESC, word) AS rank FROM snap
) r WHERE rank <= 10
