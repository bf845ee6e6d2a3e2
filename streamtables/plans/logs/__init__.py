"""Domain-agnostic jobs that transfer, clean and inspect record logs."""
