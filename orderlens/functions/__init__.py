"""Column-level functions: code dictionaries, labels, text parsing and formatting."""
