"""Spark jobs for database fleet health diagnostics and shop table maintenance."""

__version__ = "0.1.0"
