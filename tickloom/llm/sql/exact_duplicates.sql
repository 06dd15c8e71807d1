WITH bare AS (SELECT doc_id, text, array_to_string(words, '') AS content FROM document_words)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(content, '')) AS text_sha256
FROM bare
