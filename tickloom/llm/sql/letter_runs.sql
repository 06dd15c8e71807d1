SELECT doc_id, unnest(regexp_extract_all(lower_text, '[a-z\x{C0}-\x{FF}]+')) AS word FROM document_words
