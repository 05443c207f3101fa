-- cast_without_voter: reference SQL (DuckDB) over the election tables registered as views.
SELECT v.id, v.infoeleitor, v.datavoto
FROM voto v
WHERE v.infoeleitor IS NULL
   OR NOT EXISTS (SELECT 1 FROM eleitor e
                  WHERE split_part(e.infoeleitor, ',', 1) = split_part(v.infoeleitor, ',', 1))
