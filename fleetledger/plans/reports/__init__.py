"""The two 26-column asset reports and their lookup tables."""
