"""Jobs that compose the operators over stored tables."""
