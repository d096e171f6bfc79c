"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

Every operator takes a DataFrame with a ``text`` column and, if it compares documents, an integer
``doc_id``. Unless its docstring says otherwise, it handles edge cases as follows.

- Null text is treated as an empty string. Texts are never truncated.
- Null ids sort last. Rows with the same id but different texts are distinct documents,
  ordered by text hash.
- Rows with the same id and text count as one document, and each gets that document's result.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, unless an output column of the same name overwrites them.
"""
