-- voted_flag_reconciliation: reference SQL (DuckDB) over the election tables registered as views.
WITH f AS (
  SELECT split_part(infoeleitor, ',', 2) AS region, split_part(infoeleitor, ',', 1) AS code
  FROM eleitor WHERE votou AND infoeleitor IS NOT NULL
),
vc AS (SELECT DISTINCT split_part(infoeleitor, ',', 1) AS code FROM voto WHERE infoeleitor IS NOT NULL),
c AS (
  SELECT DISTINCT split_part(infoeleitor, ',', 2) AS region, split_part(infoeleitor, ',', 1) AS code
  FROM voto WHERE infoeleitor IS NOT NULL
),
fc AS (SELECT DISTINCT code FROM f)
SELECT u.uf,
       (SELECT count(*) FROM f WHERE f.region = u.uf)::BIGINT AS flagged,
       (SELECT count(*) FROM f WHERE f.region = u.uf AND f.code NOT IN (SELECT code FROM vc))::BIGINT AS flagged_no_ballot,
       (SELECT count(*) FROM c WHERE c.region = u.uf)::BIGINT AS cast_codes,
       (SELECT count(*) FROM c WHERE c.region = u.uf AND c.code NOT IN (SELECT code FROM fc))::BIGINT AS cast_not_flagged
FROM uf u
