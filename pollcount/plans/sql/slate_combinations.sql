WITH votes AS (
    SELECT DISTINCT b.eleicao, v.idvoto, c.diretorio, v.idchapa
    FROM votoapuradoporchapa v JOIN votoapurado b ON b.id = v.idvoto JOIN chapa c ON c.id = v.idchapa
    WHERE v.id IS NOT NULL AND c.diretorio IS NOT NULL AND c.numero NOT IN (0, 99)),
pairs AS (
    SELECT a.eleicao, a.diretorio AS da, b.diretorio AS db, a.idvoto, a.idchapa AS slate_a, b.idchapa AS slate_b
    FROM votes a JOIN votes b ON a.idvoto = b.idvoto AND a.diretorio < b.diretorio),
ballots AS (SELECT eleicao, da, db, count(DISTINCT idvoto) AS ballots FROM pairs GROUP BY ALL),
a AS (SELECT eleicao, da, db, slate_a, count(DISTINCT idvoto) AS votes_a FROM pairs GROUP BY ALL),
b AS (SELECT eleicao, da, db, slate_b, count(DISTINCT idvoto) AS votes_b FROM pairs GROUP BY ALL),
t AS (SELECT eleicao, slate_a, slate_b, count(*) AS together FROM pairs GROUP BY ALL)
SELECT n.eleicao, a.slate_a, b.slate_b, n.ballots, a.votes_a, b.votes_b, coalesce(t.together, 0) AS together,
       coalesce(t.together, 0)::DOUBLE * n.ballots / (a.votes_a::DOUBLE * b.votes_b) AS lift
FROM ballots n
JOIN a ON a.eleicao IS NOT DISTINCT FROM n.eleicao AND a.da = n.da AND a.db = n.db
JOIN b ON b.eleicao IS NOT DISTINCT FROM n.eleicao AND b.da = n.da AND b.db = n.db
LEFT JOIN t ON t.eleicao IS NOT DISTINCT FROM n.eleicao AND t.slate_a = a.slate_a AND t.slate_b = b.slate_b
