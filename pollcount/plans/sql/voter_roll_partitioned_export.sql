-- voter_roll_partitioned_export: reference SQL (DuckDB) over the election tables registered as views.
SELECT nullif(split_part(infoeleitor, ',', 2), '') AS region, count(*)::BIGINT AS voters
FROM eleitor GROUP BY 1
