"""Support contract coverage and hardware end-of-support jobs."""
