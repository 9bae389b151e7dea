"""Customer identity resolution across the four source systems."""
