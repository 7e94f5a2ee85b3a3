"""Jobs that monitor connection health and cost."""
