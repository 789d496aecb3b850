"""Models fitted to the fleet's telemetry: costs, growth, run times and workload types."""
