-- Word counts and heavy words of the socket feed per hour.
WITH l AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS batch_end,
         unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM line_feed),
c AS (SELECT batch_end, word, count(*) AS total FROM l GROUP BY ALL),
h AS (SELECT *, sum(total) OVER (PARTITION BY batch_end) AS every FROM c)
SELECT 'counts' AS report, batch_end, word, total FROM c
UNION ALL SELECT 'heavy', batch_end, word, total FROM h WHERE total * 1000 >= every
