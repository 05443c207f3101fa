-- roster_document_gaps: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT id, inscricaoid, nome,
         json_extract_string(documentos, '$[0].url') IS NULL AS missing_photo,
         json_extract_string(documentos, '$[2].url') IS NULL AS missing_cv
  FROM inscrito
)
SELECT * FROM x WHERE missing_photo OR missing_cv
