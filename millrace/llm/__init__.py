"""Text corpus preprocessing for LLM training: filtering, deduplication, decontamination and sequence packing.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Reporting operators return ``doc_id`` plus their
own output columns, while filtering and editing operators preserve the input columns. In both cases, additional
columns may have any name. Nothing else in the library depends on this package.
"""
