"""Restartable batch jobs that load or update tables."""
