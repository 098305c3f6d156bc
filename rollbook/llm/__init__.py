"""Operators that turn raw pages and documents into training data for language models.

All operators follow the same input conventions:

- Only the documented columns are read, so extra columns may have any name.
- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped because the output cannot reference them.
- Empty input produces an empty DataFrame with the usual output schema.

Ids are integers and should be unique. Each operator documents how it handles duplicates and ties.
"""
