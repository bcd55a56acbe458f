"""Domain-agnostic DataFrame operators: windowing, ranking, pattern detection and event matching."""
