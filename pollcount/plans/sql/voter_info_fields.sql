-- voter_info_fields: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (SELECT id, infoeleitor, len(string_split(infoeleitor, ',')) AS n FROM eleitor)
SELECT id,
       CASE WHEN n >= 1 THEN split_part(infoeleitor, ',', 1) END AS code,
       CASE WHEN n >= 2 THEN split_part(infoeleitor, ',', 2) END AS region,
       CASE WHEN n >= 3 THEN split_part(infoeleitor, ',', 3) END AS segment,
       n::INTEGER AS field_count
FROM x
