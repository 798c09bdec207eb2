"""Run logging and reports on load reliability and performance."""
