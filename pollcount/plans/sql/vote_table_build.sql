WITH rows AS (SELECT DISTINCT id, idchapa, idvoto FROM votoapuradoporchapa)
SELECT r.id, r.idvoto, r.idchapa, b.eleicao, CASE WHEN b.infoeleitor IS NOT NULL THEN split_part(b.infoeleitor, ',', 2) END AS region,
       c.diretorio, c.numero
FROM rows r JOIN votoapurado b ON b.id = r.idvoto JOIN chapa c ON c.id = r.idchapa
WHERE r.id IN (SELECT id FROM rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)
