-- Deliveries of queue request_q on virtual host '/', as timed lines.
SELECT delivery_id, ts::TIMESTAMP AS ts, body AS line FROM amqp_deliveries
WHERE vhost = '/' AND queue = 'request_q'
