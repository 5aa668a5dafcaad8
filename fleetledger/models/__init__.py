"""Models that impute missing inventory data or prioritize follow-up actions."""
