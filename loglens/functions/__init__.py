"""Column expressions and the patterns and defaults they use."""
