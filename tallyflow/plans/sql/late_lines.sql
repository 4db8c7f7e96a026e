-- Per landed file, the lines older than the landing minute of the file before it.
WITH f AS (SELECT landed_file, max(landed_at) AS landed_at FROM line_feed GROUP BY 1),
p AS (SELECT a.landed_file, a.landed_at, max(b.landed_at) AS before
      FROM f a LEFT JOIN f b ON b.landed_at < a.landed_at GROUP BY ALL),
l AS (SELECT p.landed_file, p.landed_at, CASE WHEN ts < before - INTERVAL 1 MINUTE
                                              THEN (epoch_us(p.landed_at) - epoch_us(ts)) / 1e6 END AS lateness
      FROM line_feed JOIN p USING (landed_file))
SELECT landed_file, landed_at, count(*) AS lines, count(lateness) AS late_lines,
       avg(lateness) AS mean_lateness_s, max(lateness) AS max_lateness_s
FROM l GROUP BY ALL
