-- regional_results: reference SQL (DuckDB) over the election tables registered as views.
WITH a AS (
SELECT u.uf, count(e.id)::BIGINT AS aptos
FROM uf u
LEFT JOIN eleitor e ON split_part(e.infoeleitor, ',', 2) = u.uf AND e.temimpedimento = false
GROUP BY u.uf
),
c AS (
SELECT u.uf, count(v.id)::BIGINT AS "cast"
FROM uf u
LEFT JOIN voto v ON split_part(v.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
),
ch AS (
SELECT u.uf,
       count(CASE WHEN substring(a.voto, 1, 6) = '000001' THEN 1 END)::BIGINT AS chapa1,
       count(CASE WHEN substring(a.voto, 1, 6) = '000002' THEN 1 END)::BIGINT AS chapa2,
       count(CASE WHEN substring(a.voto, 1, 6) = '000000' THEN 1 END)::BIGINT AS branco,
       count(CASE WHEN a.voto IS NOT NULL AND substring(a.voto, 1, 6) NOT IN ('000000', '000001', '000002') THEN 1 END)::BIGINT AS nulo
FROM uf u
LEFT JOIN votoapurado a ON split_part(a.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
),
r AS (
  SELECT a.uf AS estado, a.aptos, c."cast", ch.chapa1, ch.chapa2, ch.branco, ch.nulo
  FROM a JOIN c USING (uf) JOIN ch USING (uf)
),
t AS (
  SELECT sum(chapa1)::BIGINT AS tc1, sum(chapa2)::BIGINT AS tc2, sum(branco)::BIGINT AS tbranco,
         sum(nulo)::BIGINT AS tnulo, (sum(chapa1) + sum(chapa2))::BIGINT AS total_validos
  FROM r
),
e AS (
  SELECT count(CASE WHEN temimpedimento = false THEN 1 END)::BIGINT AS total_aptos, count(CASE WHEN votou THEN 1 END)::BIGINT AS total_votos
  FROM eleitor
)
SELECT r.estado, r.aptos,
       CASE WHEN r."cast" = 0 THEN 0.0 WHEN r.aptos = 0 THEN error('percentage of a zero total') ELSE r."cast"::DOUBLE / r.aptos::DOUBLE * 100 END AS percentage,
       CASE WHEN t.tc1 = 0 THEN 0.0 WHEN e.total_votos = 0 THEN error('percentage of a zero total') ELSE t.tc1::DOUBLE / e.total_votos::DOUBLE * 100 END AS percentagetc1,
       CASE WHEN t.tc2 = 0 THEN 0.0 WHEN e.total_votos = 0 THEN error('percentage of a zero total') ELSE t.tc2::DOUBLE / e.total_votos::DOUBLE * 100 END AS percentagetc2,
       CASE WHEN t.tbranco = 0 THEN 0.0 WHEN e.total_votos = 0 THEN error('percentage of a zero total') ELSE t.tbranco::DOUBLE / e.total_votos::DOUBLE * 100 END AS percenttb,
       CASE WHEN t.tnulo = 0 THEN 0.0 WHEN e.total_votos = 0 THEN error('percentage of a zero total') ELSE t.tnulo::DOUBLE / e.total_votos::DOUBLE * 100 END AS percenttn,
       CASE WHEN t.tc1 = 0 THEN 0.0 WHEN t.total_validos = 0 THEN error('percentage of a zero total') ELSE t.tc1::DOUBLE / t.total_validos::DOUBLE * 100 END AS percentvaltc1,
       CASE WHEN t.tc2 = 0 THEN 0.0 WHEN t.total_validos = 0 THEN error('percentage of a zero total') ELSE t.tc2::DOUBLE / t.total_validos::DOUBLE * 100 END AS percentvaltc2,
       r.chapa1, r.chapa2, r.branco, r.nulo,
       strftime(p.datainicioeleicao, '%d/%m/%Y %H:%M:%S') AS inicio,
       strftime(p.datafimeleicao, '%d/%m/%Y %H:%M:%S') AS fim,
       e.total_aptos, e.total_votos,
       e.total_votos::DOUBLE / e.total_aptos::DOUBLE * 100 AS percentual_participacao,
       '$as_of' AS dataatual,
       t.tc1, t.tc2, t.tbranco, t.tnulo, t.total_validos
FROM r, t, e, parametro_eleicao p
ORDER BY r.estado
