-- BM25 by brute force: every question against every article that shares a token.
WITH articles AS (
    SELECT doc_id, source,
           regexp_extract_all(lower(regexp_extract(body, '^[^\n\r]*')), '[\pL\pN]+')
               || regexp_extract_all(lower(body), '[\pL\pN]+') AS words
    FROM (SELECT *, coalesce(text, '') AS body FROM documents)
), sized AS (
    SELECT *, len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS n
    FROM articles
), postings AS (
    SELECT doc_id, source, relative_length, n, token, count(*) AS tf,
           count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM sized)
    GROUP BY doc_id, source, relative_length, n, token
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, source,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM postings JOIN asked USING (token)
    GROUP BY ALL
), scoped AS (
    SELECT *, 'all' AS scope FROM scored
    UNION ALL
    SELECT *, source FROM scored WHERE source = 'src3'
)
SELECT item_id, scope,
       row_number() OVER (PARTITION BY item_id, scope ORDER BY round(score, 6) DESC, doc_id)
           AS position,
       doc_id, score
FROM scoped
QUALIFY position <= 5
