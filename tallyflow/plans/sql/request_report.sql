-- Load, failures and response times of the request queue per path and minute.
WITH r AS (
  SELECT ts, regexp_extract(body, '(?s)^[A-Za-z]+ (/[^ ]*) u[0-9]+ ([0-9]{3}) ([0-9]{1,9})ms( .*)?$',
                            ['path', 'status', 'ms', 'rest']) AS f
  FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q')
SELECT time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS batch_end, f.path AS path, count(*) AS requests,
       count(*) FILTER (f.status LIKE '5%') AS failures,
       quantile_disc(f.ms::BIGINT, 0.5) AS median_ms, quantile_disc(f.ms::BIGINT, 0.99) AS p99_ms
FROM r WHERE f.path <> '' GROUP BY 1, 2
