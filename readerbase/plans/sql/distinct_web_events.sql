-- Each web event once.
SELECT DISTINCT * FROM web_events
