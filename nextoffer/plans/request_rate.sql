-- Requests per five-minute window, method, endpoint and status over calls counted once.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, method,
  CASE WHEN split_part(path, '?', 1) IN ('/predict', '/predict/batch', '/health', '/metrics') THEN split_part(path, '?', 1) ELSE '__unmatched__' END AS endpoint,
  status_code, count(*) AS requests, count(*) / 300.0 AS rate_per_s
FROM (SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1)
GROUP BY ALL
