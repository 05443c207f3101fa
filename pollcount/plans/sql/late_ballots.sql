-- late_ballots: reference SQL (DuckDB) over the election tables registered as views.
SELECT v.id, v.datavoto,
       CASE WHEN v.datavoto < (SELECT min(datainicioeleicao) FROM parametro_eleicao) THEN 'early' ELSE 'late' END AS status
FROM voto v
WHERE v.datavoto IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parametro_eleicao p
                  WHERE v.datavoto BETWEEN p.datainicioeleicao AND p.datafimeleicao)
