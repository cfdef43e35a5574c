"""Read-only analyses of raw API responses and stored observations."""
