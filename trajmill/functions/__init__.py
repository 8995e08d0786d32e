"""Column expressions for text, numbers, bitsets, periodic geometry and chemical naming."""
