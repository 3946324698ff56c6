"""Training, tuning, promotion and scoring of the triage classifiers."""
