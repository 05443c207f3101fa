-- slate_member_rows: reference SQL (DuckDB) over the election tables registered as views.
WITH e AS (
  SELECT id, participantes, unnest(range(json_array_length(participantes)::BIGINT)) AS pos
  FROM chapa WHERE participantes IS NOT NULL
)
SELECT id AS idchapa, pos::INTEGER AS position,
       json_extract_string(participantes, '$[' || pos || '].nome') AS nome,
       json_extract_string(participantes, '$[' || pos || '].cargo') AS cargo
FROM e
