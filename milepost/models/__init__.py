"""Models built on the stored tables. Predictive models include evaluation on held-out data."""
