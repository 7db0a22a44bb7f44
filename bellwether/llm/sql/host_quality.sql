WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, lower(source) AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS gram
    FROM placed WINDOW onward AS (PARTITION BY row_id ORDER BY place)
),
repeated AS (
    SELECT row_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows QUALIFY count(gram) OVER (PARTITION BY row_id, gram) > 1)
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM split LEFT JOIN (SELECT row_id, count(DISTINCT place) AS covered FROM repeated GROUP BY row_id) USING (row_id)
),
hosts AS (SELECT host, count(*) AS size, avg(failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY host),
overall AS (SELECT count(*) AS n, sum(size) AS total, sum(size * rate) / sum(size) AS mean FROM hosts),
spread AS (
    SELECT total, mean, sum(size * (rate - mean) ** 2) - mean * (1 - mean) * (n - 1) AS excess,
        mean * (1 - mean) * (total - sum(size ** 2) / total - (n - 1)) AS full_excess
    FROM hosts, overall GROUP BY n, total, mean
),
prior AS (
    SELECT mean, greatest(if(excess > 0 AND full_excess > 0, least(full_excess / excess - 1, total), total), 2) AS weight FROM spread
),
shrunk AS (SELECT host, (size * rate + weight * mean) / (size + weight) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM measured LEFT JOIN shrunk USING (host)
