"""Data profiling for the landed feeds: counts, sketches and samples."""
