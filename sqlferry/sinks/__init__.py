"""Table sinks and write strategies."""
