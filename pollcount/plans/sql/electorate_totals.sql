-- electorate_totals: reference SQL (DuckDB) over the election tables registered as views.
SELECT count(CASE WHEN temimpedimento = false THEN 1 END)::BIGINT AS total_aptos,
       count(CASE WHEN votou THEN 1 END)::BIGINT AS total_votos
FROM eleitor
