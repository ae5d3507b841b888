"""Text preprocessing for language-model training: filtering, deduplication, scanning and tokenisation.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- rows with a null `doc_id` are dropped, since they cannot be identified in the output;
- every other row produces one output row, including duplicate rows and duplicate ids;
- extra columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.

Texts are never truncated. Nothing else in the library imports this package.
"""
