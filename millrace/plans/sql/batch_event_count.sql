-- Messages per two-second arrival interval aligned to the epoch.
SELECT make_timestamp((epoch_us(arrived_at) // 2000000) * 2000000) AS batch_start, count(*) AS n
FROM messages GROUP BY 1
