"""Text preprocessing for LLM training: filtering, deduplication, redaction and encoding.

Operators expect documents with `doc_id` and `text` columns. Operators that return documents
preserve all other columns; an output column overwrites an input column of the same name.
"""
