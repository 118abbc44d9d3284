WITH arrays AS (
    SELECT response_id, metrics,
           unnest(['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
                   'windspeed_10m_max']) AS name,
           unnest([times, tmaxs::VARCHAR[], tmins::VARCHAR[], precips::VARCHAR[],
                   vientos::VARCHAR[]]) AS items
    FROM responses
),
judged AS (
    SELECT response_id, min(coalesce(len(items), 0))::INT AS shortest,
           bool_or(list_count(items) < len(items)) AS has_gaps
    FROM arrays
    WHERE name = 'time' OR list_contains(metrics, name)
    GROUP BY ALL
)
SELECT lat, lon, start_date, end_date, tz, attempts, response_id, coalesce(shortest, 0) AS n_days,
       CASE WHEN response_id IS NULL THEN 'failed'
            WHEN coalesce(len(times), 0) = 0 THEN 'no_data'
            WHEN shortest = 0 THEN 'missing_metric'
            WHEN shortest < end_date - start_date + 1 THEN 'short'
            WHEN has_gaps THEN 'gaps'
            ELSE 'complete' END AS outcome
FROM (SELECT lat, lon, start_date, end_date, tz, count(*) AS attempts
      FROM weather_responses GROUP BY ALL)
LEFT JOIN (SELECT * FROM responses WHERE is_latest) USING (lat, lon, start_date, end_date, tz)
LEFT JOIN judged USING (response_id)
