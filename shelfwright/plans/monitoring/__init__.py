"""Monitoring reports for the remote services, built from the service reply log."""
