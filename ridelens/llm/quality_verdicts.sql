WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
),
stops AS (
    SELECT doc_id, count(*) AS n
    FROM placed
    WHERE word IN (SELECT unnest(string_split(
        'a and are as at be by for from have in is it of on that the this to was with '
        || 'auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
        || 'au avec dans de du en est et la le les pas pour que qui sur un une '
        || 'al con del el es las lo los no para por se su una y', ' ')))
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '!')) AS n_exclamations,
           coalesce(stops.n, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
),
judged AS (
    SELECT *,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
                     CASE WHEN n_words < 50 THEN 'n_words' END,
                     CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'mean_word_length' END,
                     CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
                     CASE WHEN 5 * n_exclamations > n_words THEN 'exclamations_per_word' END,
                     CASE WHEN 20 * n_stop_words < n_words THEN 'stop_word_share' END,
                     CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_share' END,
                     CASE WHEN 2 * n_dup_lines > n_lines THEN 'dup_line_share' END,
                     CASE WHEN n_words < 3 * n_lines THEN 'words_per_line' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
