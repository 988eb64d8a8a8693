"""Segment models, their learners and grid search."""
