"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, score, format and pack documents. Each takes DataFrames and
returns one; ``queries`` applies them to the tables in a directory. Unless documented otherwise:

- documents have an integer ``doc_id`` and a ``text``, and null text is treated as empty;
- words are delimited by ASCII whitespace (space and U+0009 to U+000D);
- texts are not chunked, so task memory is proportional to the longest document;
- extra columns are passed through or ignored, and are overwritten if their names collide with an
  output column;
- empty input produces an empty result with the usual schema.

Words and word sequences are compared by 64-bit hashes. Nothing else in the library depends on
this package.
"""
