"""Reconcile the catalog with the index. A gap is an eligible book with no indexed documents."""
