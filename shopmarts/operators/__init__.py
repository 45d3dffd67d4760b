"""DataFrame operators: cleaning, marts and their building blocks, quality checks and reports."""
