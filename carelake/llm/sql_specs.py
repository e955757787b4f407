"""Reference implementations of selected queries in DuckDB SQL, not designed to scale."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM places
), repeats AS (
    SELECT doc_id, place, word, place + 20 <= n_words
           AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_REACHABILITY_CTE = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= {percent} * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
"""

NEAR_DUPLICATE_GROUPS = f"""
{_REACHABILITY_CTE.format(percent=75)}
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

SIMILAR_DOCUMENTS = f"""
{_REACHABILITY_CTE.format(percent=80)}, classes AS (
    SELECT one AS doc_id, min(other) AS lowest
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE shared = a.n_shingles AND shared = b.n_shingles
    GROUP BY one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, coalesce(min(lowest), doc_id) AS class_id
FROM sizes JOIN reach USING (doc_id) LEFT JOIN classes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

# Every run has at least 16 words that recur one period later, so a self-join on 16-word windows
# finds all runs.
RUN_DIGESTS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 15 FOLLOWING
    ) AS content
    FROM places QUALIFY place + 16 <= n_words
), recurrences AS (
    SELECT doc_id, a.place, b.place - a.place AS shift, a.place - row_number() OVER (
        PARTITION BY doc_id, b.place - a.place ORDER BY a.place
    ) AS stretch
    FROM windows a JOIN windows b USING (doc_id, content) WHERE b.place > a.place
), stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + 15 + shift AS length, shift
    FROM recurrences GROUP BY doc_id, shift, stretch
), runs AS (
    SELECT doc_id, start, length, min(shift) AS period
    FROM stretches WHERE length >= greatest(24, 3 * shift) GROUP BY doc_id, start, length
), listed AS (
    SELECT doc_id, count(*) AS n_runs,
           first([start, length, period] ORDER BY length / period DESC, start, period) AS top,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
               AS lines
    FROM runs GROUP BY doc_id
), collapsed AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept
    FROM places ANTI JOIN (
        SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
    ) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, top[1] AS start, top[2] AS length, top[3] AS period,
       1000 * top[2] // top[3] AS exponent_milli, sha256(coalesce(lines, '')) AS runs_sha256,
       sha256(coalesce(kept, '')) AS collapsed_sha256
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN collapsed USING (doc_id)
"""
