-- Share of 5xx responses per five-minute window over calls counted once.
SELECT window_start, requests, errors_5xx, (errors_5xx / 300.0) / greatest(requests / 300.0, 0.001) AS error_ratio
FROM (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
    CAST(count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx
  FROM (SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1)
  GROUP BY 1
)
