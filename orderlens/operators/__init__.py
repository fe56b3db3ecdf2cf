"""Reusable DataFrame operators: filters, attribute pivots, note selection,
semi-joins, product selections, row addressing and cell typing."""
