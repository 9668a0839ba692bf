"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

A documents table has an integer `doc_id` column and a `text` column. Unless an operator documents
otherwise, null text is treated as empty, a null ID is valid and sorts first, duplicate rows get the
same result, empty input produces empty output, and other columns are ignored. Operators that pass
input columns through overwrite any that share a name with an output column. Texts are always
processed in full, so memory usage is proportional to the longest text.
"""
