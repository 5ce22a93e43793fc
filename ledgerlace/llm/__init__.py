"""Text preprocessing for language model training: extraction, filtering, deduplication and encoding.

Each operator is a module of DataFrame transformations, and ``jobs`` runs them on stored tables.
Documents must have ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Each input row produces one output row unless the operator is meant to drop rows, so duplicate
  rows produce duplicate results and empty input produces empty output.
- When selecting one document among several, a null ``doc_id`` sorts last.
- Other columns may have any name, but are overwritten by an output column of the same name.

The rest of the library does not depend on this package.
"""
