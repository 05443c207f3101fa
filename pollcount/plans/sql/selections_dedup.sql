-- selections_dedup: reference SQL (DuckDB) over the election tables registered as views.
SELECT DISTINCT id, idchapa, idvoto FROM votoapuradoporchapa
