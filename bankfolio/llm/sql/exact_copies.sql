SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
