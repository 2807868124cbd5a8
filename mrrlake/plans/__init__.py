"""Jobs that compose the operators and publish their results."""
