"""Column-level rules. They know nothing of particular tables and use built-in expressions only."""
