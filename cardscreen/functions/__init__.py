"""Column-expression builders: text clean-up and the screening checks."""
