"""Request models, each evaluated against a baseline on a time-based holdout set."""
