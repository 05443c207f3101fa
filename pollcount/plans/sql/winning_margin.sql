-- winning_margin: reference SQL (DuckDB) over the election tables registered as views.
WITH v AS (
  SELECT c.id, c.nome, c.diretorio,
         (SELECT count(s.id) FROM votoapuradoporchapa s WHERE s.idchapa = c.id
            AND s.idvoto IN (SELECT id FROM votoapurado))::BIGINT AS votes
  FROM chapa c
  WHERE c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
),
r AS (SELECT *, row_number() OVER (PARTITION BY diretorio ORDER BY votes DESC, id) AS pos FROM v),
g AS (
  SELECT diretorio,
         max(CASE WHEN pos = 1 THEN id END) AS winner_id,
         max(CASE WHEN pos = 1 THEN votes END)::BIGINT AS winner_votes,
         coalesce(max(CASE WHEN pos = 2 THEN votes END), 0)::BIGINT AS runner_up_votes,
         sum(votes)::BIGINT AS total
  FROM r GROUP BY diretorio
)
SELECT diretorio, winner_id, winner_votes, runner_up_votes,
       (winner_votes - runner_up_votes)::BIGINT AS margin,
       CASE WHEN total = 0 THEN 0.0 ELSE (winner_votes - runner_up_votes)::DOUBLE / total::DOUBLE * 100 END AS margin_share
FROM g
