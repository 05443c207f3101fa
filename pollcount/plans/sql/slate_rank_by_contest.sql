-- slate_rank_by_contest: reference SQL (DuckDB) over the election tables registered as views.
WITH v AS (
  SELECT c.id, c.nome, c.diretorio,
         (SELECT count(s.id) FROM votoapuradoporchapa s WHERE s.idchapa = c.id
            AND s.idvoto IN (SELECT id FROM votoapurado))::BIGINT AS votes
  FROM chapa c
  WHERE c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
)
SELECT diretorio, id, nome, votes,
       CASE WHEN sum(votes) OVER (PARTITION BY diretorio) = 0 THEN 0.0
            ELSE votes::DOUBLE / (sum(votes) OVER (PARTITION BY diretorio))::DOUBLE * 100 END AS share,
       (rank() OVER (PARTITION BY diretorio ORDER BY votes DESC))::INTEGER AS rank
FROM v
