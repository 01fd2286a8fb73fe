"""A/B experiments: design, assignment, randomization checks and treatment effect analysis."""
