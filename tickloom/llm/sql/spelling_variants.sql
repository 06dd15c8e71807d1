WITH RECURSIVE counted AS (SELECT word, count(*) AS n FROM letter_runs GROUP BY word HAVING n >= 3 AND length(word) >= 5),
places AS (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM counted),
shortened AS (SELECT word, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest FROM places),
insertions AS (SELECT s.word AS longer, c.word AS shorter FROM shortened s JOIN counted c ON c.word = s.rest),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT longer, shorter FROM insertions
    UNION SELECT shorter, longer FROM insertions
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN counted ON counted.word = near.other GROUP BY near.word
),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN other_n >= 2 * n THEN other END AS form, CASE WHEN other_n >= 2 * n THEN other_n END AS form_n
    FROM counted LEFT JOIN best USING (word)
),
walked AS (
    SELECT word, word AS reached, 0 AS steps FROM forms
    UNION ALL
    SELECT walked.word, form, steps + 1 FROM walked JOIN forms ON forms.word = reached WHERE form IS NOT NULL
),
roots AS (SELECT word, arg_max(reached, steps) AS root FROM walked GROUP BY word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
