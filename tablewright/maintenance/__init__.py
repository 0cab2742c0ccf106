"""Multi-step batch jobs that modify stored tables and can be safely interrupted and rerun at any point."""
