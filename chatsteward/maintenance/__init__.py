"""Table maintenance rules, grouped by phase, and the job that applies them."""
