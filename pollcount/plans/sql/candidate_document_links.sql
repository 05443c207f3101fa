-- candidate_document_links: reference SQL (DuckDB) over the election tables registered as views.
WITH e AS (
  SELECT id, documentos, unnest(range(json_array_length(documentos)::BIGINT)) AS pos
  FROM inscrito WHERE documentos IS NOT NULL
)
SELECT id, pos::INTEGER AS position, json_extract_string(documentos, '$[' || pos || '].url') AS url
FROM e
