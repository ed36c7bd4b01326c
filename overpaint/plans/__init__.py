"""End-to-end jobs that read input, apply operators, write output and publish a run report."""
