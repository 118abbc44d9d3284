WITH shares AS (
    SELECT *, carried / sum(carried) OVER (PARTITION BY prov, muni) AS share
    FROM (SELECT prov, muni, empresa, sum(cantidad) AS carried FROM rides GROUP BY ALL)
    WHERE prov IS NOT NULL AND muni IS NOT NULL AND empresa IS NOT NULL AND carried > 0
)
SELECT prov AS provincia, muni AS municipio, count(*) AS operators, sum(carried)::BIGINT AS trips,
       first(empresa ORDER BY carried DESC, empresa) AS top_empresa, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY ALL
