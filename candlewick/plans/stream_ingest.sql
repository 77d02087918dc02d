-- needs: hour_topic_bars
SELECT * FROM hour_topic_bars h
WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = h.symbol
                  AND s.date = strftime(h.datetime, '%Y-%m-%d') AND s.time = strftime(h.datetime, '%H:%M:%S'))
