-- hourly_turnout: reference SQL (DuckDB) over the election tables registered as views.
SELECT u.uf, date_trunc('hour', v.datavoto) AS hour, count(*)::BIGINT AS "cast"
  FROM voto v JOIN uf u ON u.uf = split_part(v.infoeleitor, ',', 2)
  WHERE v.datavoto IS NOT NULL
  GROUP BY 1, 2
