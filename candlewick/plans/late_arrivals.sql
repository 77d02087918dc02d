-- needs: typed_bar_records
SELECT symbol, count(*) FILTER (WHERE delay > 24) AS late_rows, max(delay) AS max_delay_hours
FROM (SELECT symbol, (epoch_us(received_at) - epoch_us(datetime) - 3600000000) / 3.6e9 AS delay
      FROM typed_bar_records WHERE valid)
GROUP BY symbol HAVING count(*) FILTER (WHERE delay > 24) > 0
