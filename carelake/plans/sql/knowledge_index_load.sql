-- One index record per article.
WITH articles AS (
    SELECT doc_id, doc_id || '.md' AS source, coalesce(text, '') AS content FROM documents
)
SELECT 'doc' || (row_number() OVER (ORDER BY source) - 1) AS id,
       if(content = '', doc_id::TEXT,
          trim(ltrim(regexp_extract(content, '^[^\n\r]*'), '# '), ' ' || chr(9))) AS title,
       content, source
FROM articles
