SELECT lookup_id, response_id, fecha, tmaxs[1] AS tmax, tmins[1] AS tmin
FROM questions JOIN responses USING (lat, lon, tz)
WHERE start_date = fecha AND end_date = fecha
  AND len(times) > 0 AND len(tmaxs) > 0 AND len(tmins) > 0
  AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN -24 * 3600e6 AND 10 * 60e6
