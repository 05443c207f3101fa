WITH votes AS (
    SELECT CASE WHEN b.infoeleitor IS NOT NULL THEN split_part(b.infoeleitor, ',', 2) END AS region, b.eleicao, c.diretorio, v.idchapa, v.idvoto,
           coalesce(c.numero NOT IN (0, 99), false) AS real
    FROM votoapuradoporchapa v JOIN votoapurado b ON b.id = v.idvoto JOIN chapa c ON c.id = v.idchapa
    WHERE v.id IS NOT NULL)
SELECT grouping(region) = 1 AS all_regions, grouping(eleicao) = 1 AS all_constituencies,
       CASE WHEN grouping(idchapa) = 0 THEN 'slate' WHEN grouping(diretorio) = 0 THEN 'contest' ELSE 'all' END AS level,
       region, eleicao, diretorio, idchapa,
       count(*) AS votes, count(*) FILTER (WHERE real) AS valid, count(DISTINCT idvoto) AS ballots
FROM votes
GROUP BY GROUPING SETS (
    (region, eleicao, diretorio, idchapa), (region, eleicao, diretorio), (region, eleicao),
    (region, diretorio, idchapa), (region, diretorio), (region),
    (eleicao, diretorio, idchapa), (eleicao, diretorio), (eleicao),
    (diretorio, idchapa), (diretorio), ())
HAVING count(*) > 0
