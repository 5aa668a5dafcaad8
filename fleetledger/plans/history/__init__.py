"""Change detection between extracts, and the persisted tables that track those changes."""
