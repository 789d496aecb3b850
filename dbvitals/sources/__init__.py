"""Table schemas, readers, and the stored tables and reports that the jobs write."""
