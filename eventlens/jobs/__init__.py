"""Restartable jobs that process raw feeds and persist the results."""
