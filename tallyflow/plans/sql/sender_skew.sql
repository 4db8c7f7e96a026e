-- Lines, tokens and share of the socket feed per sender and hour.
WITH l AS (
  SELECT sender, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS batch_end,
         CASE WHEN line IS NULL THEN 0 WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(line, ' '), ' ')) END AS tokens
  FROM line_feed)
SELECT sender, batch_end, count(*) AS lines, sum(tokens)::BIGINT AS tokens,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_end) AS share
FROM l GROUP BY sender, batch_end
