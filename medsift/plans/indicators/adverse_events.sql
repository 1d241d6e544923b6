-- Rows per primary reaction, most first.
SELECT adverse_event, count(adverse_event) AS event_count
FROM (${derived_history})
GROUP BY adverse_event
ORDER BY event_count DESC
