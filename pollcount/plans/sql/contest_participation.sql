-- contest_participation: reference SQL (DuckDB) over the election tables registered as views.
WITH d AS (SELECT DISTINCT diretorio FROM chapa),
w AS (
  SELECT c.diretorio, count(DISTINCT s.idvoto)::BIGINT AS ballots_with
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  WHERE s.idvoto IN (SELECT id FROM votoapurado)
  GROUP BY c.diretorio
),
p AS (
  SELECT c.diretorio,
         (count(s.id) FILTER (WHERE c.numero = 0))::BIGINT AS blank,
         (count(s.id) FILTER (WHERE c.numero = 99))::BIGINT AS void
  FROM votoapuradoporchapa s JOIN chapa c ON c.id = s.idchapa
  GROUP BY c.diretorio
),
n AS (SELECT count(*)::BIGINT AS ballots FROM votoapurado)
SELECT d.diretorio, coalesce(w.ballots_with, 0)::BIGINT AS ballots_with,
       (n.ballots - coalesce(w.ballots_with, 0))::BIGINT AS ballots_without,
       coalesce(p.blank, 0)::BIGINT AS blank, coalesce(p.void, 0)::BIGINT AS void
FROM d LEFT JOIN w ON w.diretorio = d.diretorio LEFT JOIN p ON p.diretorio = d.diretorio, n
