-- choices_by_region: reference SQL (DuckDB) over the election tables registered as views.
SELECT u.uf,
       count(CASE WHEN substring(a.voto, 1, 6) = '000001' THEN 1 END)::BIGINT AS chapa1,
       count(CASE WHEN substring(a.voto, 1, 6) = '000002' THEN 1 END)::BIGINT AS chapa2,
       count(CASE WHEN substring(a.voto, 1, 6) = '000000' THEN 1 END)::BIGINT AS branco,
       count(CASE WHEN a.voto IS NOT NULL AND substring(a.voto, 1, 6) NOT IN ('000000', '000001', '000002') THEN 1 END)::BIGINT AS nulo
FROM uf u
LEFT JOIN votoapurado a ON split_part(a.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
