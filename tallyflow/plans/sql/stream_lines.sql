-- Every landed socket-feed row projected to its four data columns.
SELECT line_id, ts::TIMESTAMP AS ts, sender, line FROM line_feed
