WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), placed_words AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT place, position, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed_words
    WINDOW in_text AS (PARTITION BY place ORDER BY position)
), repeats AS (
    SELECT place, count(DISTINCT position + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, three) > 1), range(3) s(step)
    GROUP BY place
), stop_words AS (
    SELECT unnest(string_split(
        'the of and to a in is that it was for on are as with be by at this from or have '
        || 'der die und den von zu das mit sich des auf für ist im dem nicht ein eine als '
        || 'de la le et les en un du une que est pour qui dans par el y los del se las por con no una su para al lo',
        ' '
    )) AS word
), stops AS (
    SELECT place, count(*) AS n_stop_words
    FROM placed_words
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_words)
    GROUP BY place
), counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
        coalesce(n_stop_words, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (place) LEFT JOIN stops USING (place)
), judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_words' END,
        CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 2.5 AND 12 THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 5 * n_non_letters > 2 * word_chars THEN 'few_letters' END,
        CASE WHEN 50 * n_stop_words < greatest(n_words, 1) THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 2 * n_ellipsis_lines > n_lines THEN 'ellipsis_lines' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept,
    failed_rules
FROM judged
