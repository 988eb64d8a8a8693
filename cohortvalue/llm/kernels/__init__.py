"""Task-local routines that process a single bounded batch. The operators handle partitioning and batching."""
