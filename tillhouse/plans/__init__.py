"""End-to-end jobs: the loads, reports and exports that a scheduler runs."""
