-- Each text's measurements, the rules that it fails and the verdicts. One doc_id must name one text.
WITH texts AS (
    SELECT doc_id, whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS whole FROM documents)
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, word = lag(word) OVER onward AS echo,
           list(word) OVER (onward ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM repeated),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words,
           len(lines) AS n_lines,
           (SELECT count(*) FROM phrases WHERE phrases.doc_id = texts.doc_id AND echo) AS n_echo_words,
           length(regexp_replace(whole, '[\x00-\x40\x5B-\x60\x7B-\x7F]+', '', 'g')) AS n_letters,
           length(regexp_replace(whole, '[^A-Z]+', '', 'g')) AS n_capitals
    FROM texts
),
judged AS (
    SELECT *, [
        n_words < 10,
        100 * n_repeat_words > 20 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_dup_lines > 60 * n_lines,
        100 * n_echo_words > 30 * n_words,
        100 * n_capitals > 60 * n_letters,
        100 * n_letters < 50 * word_chars,
        word_chars < 2 * n_words,
        word_chars > 20 * n_words,
        n_words < 50,
        100 * n_dup_lines > 30 * n_lines,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
    ] AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       list_bool_or(failures[:2]) AS base_failed,
       NOT list_bool_or(failures[:9]) AS kept,
       n_lines, n_echo_words, n_letters, n_capitals,
       list_sum([failures[place + 1]::BIGINT << place FOR place IN range(len(failures))])::BIGINT AS failure_bits,
       2 AS policy_version
FROM documents JOIN judged USING (doc_id)
