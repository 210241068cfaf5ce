"""Test helpers: row comparisons, table builders and row-by-row reference implementations."""
