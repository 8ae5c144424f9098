"""Query plans: the activity model, table loads and reports."""
