-- Page events of configured pages from {start} to {end}.
SELECT visitor_id, page_id, day, num_events, num_minutes, account_id, user_agent, loaded_at
FROM page_events
WHERE page_id IN (SELECT page_id FROM app_pages) AND day BETWEEN DATE '{start}' AND DATE '{end}'
