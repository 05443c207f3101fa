SELECT id, infoeleitor, datavoto, datavoto + INTERVAL 2 HOUR AS due
FROM voto
WHERE datavoto IS NOT NULL
  AND id NOT IN (
    SELECT v.id FROM voto v JOIN apuracao a ON a.idcedula = v.id
    WHERE a.dataapuracao <= v.datavoto + INTERVAL 2 HOUR)
