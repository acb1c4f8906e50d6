"""Batch jobs that modify the warehouse. Each documents its behavior when interrupted and rerun."""
