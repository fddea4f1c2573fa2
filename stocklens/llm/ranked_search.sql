-- The fifty best documents for each benchmark item, from every score worked out in full.
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM documents
),
counts AS (SELECT doc_id, word, count(*) AS tf FROM found GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS length FROM found GROUP BY ALL),
totals AS (SELECT count(*) AS documents, sum(length)::BIGINT AS length FROM lengths),
weights AS (
    SELECT word, floor(1000 * ln((2 * (SELECT documents FROM totals) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts GROUP BY word
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM benchmark
),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * lengths.length * totals.documents) // totals.length))))::BIGINT AS score
    FROM asked JOIN counts USING (word) JOIN weights USING (word) JOIN lengths USING (doc_id) CROSS JOIN totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
