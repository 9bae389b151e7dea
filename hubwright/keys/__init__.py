"""Business key discovery, scoring and governance."""
