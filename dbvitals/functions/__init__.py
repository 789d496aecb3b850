"""Column expressions shared by the jobs, all composed of Spark's built-in functions."""
