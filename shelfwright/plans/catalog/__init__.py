"""Snapshots, integrity checks and index eligibility for the relational catalog."""
