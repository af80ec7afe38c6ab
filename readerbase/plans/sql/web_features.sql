-- Each reader's web features, by the delivered user ids.
WITH hits AS {{distinct_web_events}}
SELECT * FROM {{web_behaviour}}
