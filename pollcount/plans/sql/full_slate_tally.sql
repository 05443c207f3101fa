-- full_slate_tally: reference SQL (DuckDB) over the election tables registered as views.
SELECT c.id, c.nome, c.diretorio, c.numero,
       (SELECT count(s.id) FROM votoapuradoporchapa s WHERE s.idchapa = c.id)::BIGINT AS votes,
       (SELECT count(s.id) FROM votoapuradoporchapa s WHERE s.idchapa = c.id
          AND s.idvoto IN (SELECT id FROM votoapurado))::BIGINT AS votes_counted
FROM chapa c
