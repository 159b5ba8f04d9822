-- uses: deliveries
SELECT DISTINCT feed, arrival_seq, instant AS event_time,
       coalesce(year(instant) = 2025, false) AS in_window
FROM deliveries
