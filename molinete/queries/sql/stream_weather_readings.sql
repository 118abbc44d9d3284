SELECT lat, lon, tz, fecha, response_id, tmax, tmin, precip, viento
FROM readings
WHERE fecha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lon, tz, fecha ORDER BY response_id DESC, position) = 1
