"""Brute-force DuckDB SQL reference implementations of ``queries``, used by the tests."""

REPEATED_SUBSTRINGS = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS data FROM documents),
starts AS (SELECT *, unnest(range(0, strlen(data) // 2, 500)) AS start FROM texts),
chunks AS MATERIALIZED (SELECT doc_id, start, substring(data, 2 * start + 1, 1100) AS chunk FROM starts),
steps AS (SELECT *, unnest(range(least(strlen(chunk) // 2, 500))) AS step FROM chunks),
bytes AS (SELECT doc_id, start + step AS place, substring(chunk, 2 * step + 1, 100) AS ahead FROM steps),
repeats AS (SELECT *, strlen(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats FROM bytes),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[place + 1:place + width] FOR place IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
aheads AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words),
windows AS (
    SELECT doc_id, start, ahead[:width] AS passage
    FROM aheads JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON len(ahead) >= width),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(passage))) AS place
    FROM windows JOIN item_windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
copies AS (SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substring(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]
        FOR place IN range(32)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM copies"""
