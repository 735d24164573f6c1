SELECT DISTINCT * FROM entries WHERE player <> 'bye' AND event_date IS NOT NULL
