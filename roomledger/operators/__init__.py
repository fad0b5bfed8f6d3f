"""Reusable relational operators: projections, null-safe joins, dense keys,
global ranking, slowly-changing-dimension merges and data-quality reports."""
