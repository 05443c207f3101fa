-- ballot_payload_audit: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT CASE
           WHEN voto IS NULL THEN 'null'
           WHEN voto = '' THEN 'empty'
           WHEN regexp_matches(voto, '^\s') THEN 'leading_space'
           WHEN length(voto) < 6 THEN 'short'
           WHEN NOT regexp_matches(substring(voto, 1, 6), '^[0-9]{6}$') THEN 'non_numeric'
           WHEN substring(voto, 1, 6) IN ('000000', '000001', '000002') THEN 'known'
           ELSE 'unknown_code' END AS problem
  FROM votoapurado
),
k AS (SELECT unnest(['null', 'empty', 'leading_space', 'short', 'non_numeric', 'known', 'unknown_code']) AS problem)
SELECT k.problem, count(x.problem)::BIGINT AS ballots
FROM k LEFT JOIN x ON x.problem = k.problem
GROUP BY k.problem
