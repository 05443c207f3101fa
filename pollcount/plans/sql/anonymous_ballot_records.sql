WITH chosen AS (
    SELECT idvoto, list(idchapa ORDER BY idchapa) AS slates FROM votoapuradoporchapa WHERE id IS NOT NULL AND idchapa IS NOT NULL GROUP BY idvoto)
SELECT b.eleicao, u.uf AS region,
       CASE WHEN b.voto IS NULL THEN NULL WHEN b.voto[1:6] = '000001' THEN 'chapa1' WHEN b.voto[1:6] = '000002' THEN 'chapa2'
            WHEN b.voto[1:6] = '000000' THEN 'branco' ELSE 'nulo' END AS choice,
       coalesce(c.slates, []) AS slates
FROM votoapurado b
LEFT JOIN uf u ON u.uf = split_part(b.infoeleitor, ',', 2)
LEFT JOIN chosen c ON c.idvoto = b.id
