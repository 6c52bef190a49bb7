"""Sources and sinks: extract schemas, CSV extracts, stored tables."""
