-- voter_flag_merge: reference SQL (DuckDB) over the election tables registered as views.
SELECT e.id, e.infoeleitor, e.temimpedimento,
       CASE WHEN e.infoeleitor IS NOT NULL AND EXISTS (
              SELECT 1 FROM voto v WHERE v.infoeleitor IS NOT NULL
                AND split_part(v.infoeleitor, ',', 1) = split_part(e.infoeleitor, ',', 1))
            THEN true ELSE e.votou END AS votou
FROM eleitor e
