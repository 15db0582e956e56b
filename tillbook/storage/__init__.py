"""Storage layer for jobs: the shared workspace folder and mutable tables."""
