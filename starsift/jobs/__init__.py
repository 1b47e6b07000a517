"""Batch jobs that write persistent outputs: tables, models and exports."""
