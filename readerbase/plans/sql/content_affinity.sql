-- The share of each reader's events in each section.
WITH hits AS {{distinct_web_events}}
SELECT * FROM {{section_shares}}
