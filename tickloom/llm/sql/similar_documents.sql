WITH corpus AS (
    SELECT doc_id, lower_words, count(*) OVER () AS n, len(lower_words) / avg(len(lower_words)) OVER () AS relative_length
    FROM document_words
),
counted AS (
    SELECT doc_id, n, relative_length, term, count(*) AS tf FROM corpus, unnest(lower_words) AS words (term) GROUP BY ALL
),
weighted AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
    FROM counted
),
scored AS (
    SELECT asking.doc_id AS query_id, found.doc_id, sum(ceil(found.weight * 2 ** 32)) / 2 ** 32 AS score
    FROM counted asking JOIN weighted found USING (term) WHERE asking.doc_id % 20 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
