"""Query plans: silver and gold models, reports, checks and analyses."""
