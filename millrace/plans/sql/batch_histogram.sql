-- Messages per one-second arrival interval and offset modulo 10.
SELECT make_timestamp((epoch_us(arrived_at) // 1000000) * 1000000) AS batch_start,
       CAST(msg_offset % 10 AS INTEGER) AS bucket, count(*) AS n
FROM messages GROUP BY 1, 2
