"""Statistical models of churn, call propensity, journeys and written feedback."""
