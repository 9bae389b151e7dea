"""Apply customer change events to the state of the four source systems."""
