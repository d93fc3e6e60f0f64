"""End-to-end plans: model training and scoring, batch jobs and the per-table queries."""
