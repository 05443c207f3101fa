-- cumulative_turnout: reference SQL (DuckDB) over the election tables registered as views.
WITH h AS (SELECT date_trunc('hour', datavoto) AS hour, count(*) AS "cast" FROM voto WHERE datavoto IS NOT NULL GROUP BY 1),
a AS (SELECT count(CASE WHEN temimpedimento = false THEN 1 END) AS aptos FROM eleitor),
c AS (SELECT hour, "cast", sum("cast") OVER (ORDER BY hour) AS cumulative FROM h)
SELECT c.hour, c."cast"::BIGINT AS "cast", c.cumulative::BIGINT AS cumulative,
       CASE WHEN c.cumulative = 0 THEN 0.0 WHEN a.aptos = 0 THEN error('percentage of a zero total') ELSE c.cumulative::DOUBLE / a.aptos::DOUBLE * 100 END AS share
FROM c, a
