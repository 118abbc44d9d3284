SELECT make_timestamp((epoch_us(fetched_at) // 21600000000 - back) * 21600000000) AS window_start,
       count(*) AS attempts,
       count(*) FILTER (NOT coalesce(http_status = 200 AND json_valid(body), false)) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM weather_responses)
GROUP BY ALL
