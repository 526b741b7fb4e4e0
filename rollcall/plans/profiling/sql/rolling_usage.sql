SELECT event_type, round(sum(value) FILTER (isfinite(value)), 4) AS credits_7d,
       round(sum(value) FILTER (isfinite(value) AND ts >= as_of - INTERVAL 24 HOUR), 4) AS credits_1d,
       round(sum(value) FILTER (isfinite(value)) * 4, 2) AS cost_7d
FROM (SELECT *, max(ts) OVER () AS as_of FROM events)
WHERE ts >= as_of - INTERVAL 168 HOUR
GROUP BY event_type
