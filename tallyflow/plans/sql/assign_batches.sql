-- Every socket-feed line with the end of its ten-second interval.
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, line_id, line FROM line_feed
