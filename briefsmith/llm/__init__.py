"""Web crawl preprocessing for LLM training: filtering, deduplication, tokenization and export.

The rest of the library does not depend on this package. Document operators require the columns
`doc_id` and `text`. When an operator adds columns to its input, they overwrite input columns of
the same name and all other columns pass through.
"""
