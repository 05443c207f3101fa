WITH ballots AS (SELECT id, eleicao, split_part(infoeleitor, ',', 1) AS code FROM votoapurado),
votes AS (
    SELECT v.idvoto, b.eleicao, b.code, c.diretorio, v.idchapa
    FROM votoapuradoporchapa v JOIN ballots b ON b.id = v.idvoto JOIN chapa c ON c.id = v.idchapa
    WHERE v.id IS NOT NULL AND c.numero NOT IN (0, 99)),
overvoted AS (
    SELECT DISTINCT idvoto FROM (SELECT idvoto, diretorio FROM votes GROUP BY ALL HAVING count(DISTINCT idchapa) > 1)),
voters AS (SELECT split_part(infoeleitor, ',', 1) AS code, bool_or(coalesce(temimpedimento, false)) AS barred FROM eleitor GROUP BY 1),
shared AS (SELECT code FROM ballots GROUP BY code HAVING count(*) > 1),
judged AS (
    SELECT eleicao, diretorio, idchapa,
           code IS NULL OR code NOT IN (SELECT code FROM voters WHERE code IS NOT NULL AND NOT barred)
           OR code IN (SELECT code FROM shared WHERE code IS NOT NULL) OR idvoto IN (SELECT idvoto FROM overvoted) AS disputed
    FROM votes),
slates AS (
    SELECT eleicao, diretorio, idchapa, count(*) AS votes, count(*) FILTER (WHERE NOT disputed) AS clean FROM judged GROUP BY ALL),
tops AS (
    SELECT *, max(votes) OVER seat AS most, max(clean) OVER seat AS most_clean FROM slates WINDOW seat AS (PARTITION BY eleicao, diretorio)),
seats AS (
    SELECT eleicao, diretorio, CAST(sum(votes) AS BIGINT) AS votes, CAST(sum(votes - clean) AS BIGINT) AS disputed,
           list(idchapa ORDER BY idchapa) FILTER (WHERE votes = most) AS leaders,
           coalesce(list(idchapa ORDER BY idchapa) FILTER (WHERE clean = most_clean AND clean > 0), []) AS leaders_undisputed
    FROM tops GROUP BY ALL)
SELECT *, leaders <> leaders_undisputed AS changed FROM seats
