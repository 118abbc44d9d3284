WITH known AS (
    SELECT prov, muni, measure, fecha, x
    FROM weather UNPIVOT (x FOR measure IN (tmax, tmin, viento))
),
lacking AS (
    SELECT prov, muni, measure, fecha + unnest([1, 2, 3]) AS fecha FROM known
    EXCEPT
    SELECT prov, muni, measure, fecha FROM known
)
SELECT l.prov AS provincia, l.muni AS municipio, l.fecha, l.measure,
       (a.x * (b.fecha - l.fecha) + b.x * (l.fecha - a.fecha)) / (b.fecha - a.fecha) AS value
FROM lacking l
ASOF JOIN known a
    ON a.prov = l.prov AND a.muni = l.muni AND a.measure = l.measure AND a.fecha < l.fecha
ASOF JOIN known b
    ON b.prov = l.prov AND b.muni = l.muni AND b.measure = l.measure AND b.fecha > l.fecha
WHERE b.fecha - a.fecha <= 4
