"""Backfill missing labels. A label is the learning outcome that a question tests."""
