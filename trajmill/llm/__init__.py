"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Unless its docstring says otherwise, every operator in this package follows these conventions:

- It reads only the specified columns, so other columns may have any name.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- Ids are passed through as opaque values: a row with a null or duplicate id produces an output row like any other.
- An empty input produces an empty result with the usual schema.
"""
