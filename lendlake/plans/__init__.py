"""Jobs composed from the operators: keyed, strict, audited and validation jobs."""
