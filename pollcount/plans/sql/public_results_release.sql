WITH ballots AS (SELECT id, eleicao, CASE WHEN infoeleitor IS NOT NULL THEN split_part(infoeleitor, ',', 2) END AS region FROM votoapurado),
g AS (SELECT region, eleicao, count(*) AS n FROM ballots GROUP BY ALL),
ranked AS (
    SELECT *, sum(CASE WHEN n < 10 THEN n ELSE 0 END) OVER e AS pool,
           row_number() OVER (PARTITION BY eleicao ORDER BY n < 10, n, region NULLS LAST) AS place
    FROM g WINDOW e AS (PARTITION BY eleicao)),
placed AS (
    SELECT region, eleicao, n, n < 10 OR (pool BETWEEN 1 AND 9 AND place = 1) AS pooled FROM ranked),
sized AS (
    SELECT region, eleicao, pooled, CASE WHEN pooled THEN sum(n) OVER (PARTITION BY eleicao, pooled) ELSE n END AS ballots FROM placed)
SELECT s.pooled, CASE WHEN NOT s.pooled THEN s.region END AS region, s.eleicao, v.idchapa, CAST(s.ballots AS BIGINT) AS ballots, count(*) AS votes
FROM votoapuradoporchapa v
JOIN ballots b ON b.id = v.idvoto
JOIN chapa c ON c.id = v.idchapa
JOIN sized s ON s.region IS NOT DISTINCT FROM b.region AND s.eleicao IS NOT DISTINCT FROM b.eleicao
WHERE v.id IS NOT NULL AND s.ballots >= 10
GROUP BY ALL
