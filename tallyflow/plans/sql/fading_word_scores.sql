-- Word scores of the socket feed that halve every hour, per second and word.
WITH l AS (
  SELECT time_bucket(INTERVAL 1 SECOND, ts) + INTERVAL 1 SECOND AS batch_end,
         unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM line_feed),
c AS (SELECT batch_end, word, count(*) AS total FROM l GROUP BY ALL)
SELECT a.batch_end, a.word, a.total, sum(b.total * 0.5 ^ ((epoch(a.batch_end) - epoch(b.batch_end)) / 3600)) AS score
FROM c a JOIN c b ON a.word = b.word AND b.batch_end <= a.batch_end GROUP BY ALL
