"""Extract records from paginated API responses and track the status of each extract."""
