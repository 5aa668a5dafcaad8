"""Readers for landed tables, saved responses, the paginated API and SQL databases."""
