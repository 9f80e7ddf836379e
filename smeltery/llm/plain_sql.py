"""DuckDB SQL reference implementations of selected corpus jobs, used by tests to verify results."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND words <> []
), runs AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([
               array_to_string(words[i:i + width - 1], ' ')
               FOR i IN range(1, len(words) - width + 2)
           ]) AS run
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM runs AS d JOIN runs AS i USING (run)
    WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE kind = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
