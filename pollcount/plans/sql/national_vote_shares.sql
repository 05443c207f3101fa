-- national_vote_shares: reference SQL (DuckDB) over the election tables registered as views.
WITH c AS (
SELECT u.uf,
       count(CASE WHEN substring(a.voto, 1, 6) = '000001' THEN 1 END)::BIGINT AS chapa1,
       count(CASE WHEN substring(a.voto, 1, 6) = '000002' THEN 1 END)::BIGINT AS chapa2,
       count(CASE WHEN substring(a.voto, 1, 6) = '000000' THEN 1 END)::BIGINT AS branco,
       count(CASE WHEN a.voto IS NOT NULL AND substring(a.voto, 1, 6) NOT IN ('000000', '000001', '000002') THEN 1 END)::BIGINT AS nulo
FROM uf u
LEFT JOIN votoapurado a ON split_part(a.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
),
t AS (
  SELECT sum(chapa1)::BIGINT AS tc1, sum(chapa2)::BIGINT AS tc2,
         sum(branco)::BIGINT AS tbranco, sum(nulo)::BIGINT AS tnulo
  FROM c
),
e AS (
  SELECT count(CASE WHEN temimpedimento = false THEN 1 END)::BIGINT AS total_aptos, count(CASE WHEN votou THEN 1 END)::BIGINT AS total_votos
  FROM eleitor
),
x AS (SELECT t.*, (tc1 + tc2)::BIGINT AS total_validos, e.* FROM t, e)
SELECT tc1, tc2, tbranco, tnulo, total_validos, total_aptos, total_votos,
       CASE WHEN tc1 = 0 THEN 0.0 WHEN total_votos = 0 THEN error('percentage of a zero total') ELSE tc1::DOUBLE / total_votos::DOUBLE * 100 END AS percentagetc1,
       CASE WHEN tc2 = 0 THEN 0.0 WHEN total_votos = 0 THEN error('percentage of a zero total') ELSE tc2::DOUBLE / total_votos::DOUBLE * 100 END AS percentagetc2,
       CASE WHEN tbranco = 0 THEN 0.0 WHEN total_votos = 0 THEN error('percentage of a zero total') ELSE tbranco::DOUBLE / total_votos::DOUBLE * 100 END AS percenttb,
       CASE WHEN tnulo = 0 THEN 0.0 WHEN total_votos = 0 THEN error('percentage of a zero total') ELSE tnulo::DOUBLE / total_votos::DOUBLE * 100 END AS percenttn,
       CASE WHEN tc1 = 0 THEN 0.0 WHEN total_validos = 0 THEN error('percentage of a zero total') ELSE tc1::DOUBLE / total_validos::DOUBLE * 100 END AS percentvaltc1,
       CASE WHEN tc2 = 0 THEN 0.0 WHEN total_validos = 0 THEN error('percentage of a zero total') ELSE tc2::DOUBLE / total_validos::DOUBLE * 100 END AS percentvaltc2,
       total_votos::DOUBLE / total_aptos::DOUBLE * 100 AS percentual_participacao
FROM x
