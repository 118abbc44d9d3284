SELECT source, text AS date_text, count(*) AS n_rows, exact_day AS strict_date, day AS lenient_date,
       day::VARCHAR AS iso_text, left(day::VARCHAR, 4) AS year_text
FROM (SELECT 'ridership_raw' AS source, dia_transporte AS text FROM ridership_raw
      UNION ALL SELECT 'weather_stored', fecha FROM weather_stored
      UNION ALL SELECT 'weather_lookups', fecha FROM weather_lookups)
LEFT JOIN dates USING (text)
GROUP BY ALL
