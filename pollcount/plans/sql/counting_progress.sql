-- counting_progress: reference SQL (DuckDB) over the election tables registered as views.
WITH c AS (SELECT idcedula, min(dataapuracao) AS counted_at FROM apuracao WHERE dataapuracao IS NOT NULL GROUP BY idcedula),
b AS (SELECT u.uf, v.datavoto, c.counted_at FROM voto v JOIN uf u ON u.uf = split_part(v.infoeleitor, ',', 2)
      LEFT JOIN c ON c.idcedula = v.id WHERE v.datavoto IS NOT NULL),
e AS (SELECT uf, date_trunc('hour', datavoto)::TIMESTAMP AS hour, 1 AS cast_, 0 AS counted_, NULL AS wait FROM b
      UNION ALL
      SELECT uf, date_trunc('hour', counted_at)::TIMESTAMP, 0, 1, date_diff('microsecond', datavoto, counted_at) / 6e7 FROM b WHERE counted_at IS NOT NULL),
h AS (SELECT uf, hour, sum(cast_)::BIGINT AS "cast", sum(counted_)::BIGINT AS counted, avg(wait) AS wait FROM e GROUP BY uf, hour)
SELECT uf, hour, "cast", counted, (sum("cast" - counted) OVER (PARTITION BY uf ORDER BY hour))::BIGINT AS backlog, wait AS mean_wait_minutes
FROM h
