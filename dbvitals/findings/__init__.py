"""Diagnostic suite: health checks, the findings log and reporting."""
