"""End-to-end jobs invoked by a scheduler."""
