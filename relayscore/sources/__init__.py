"""Sources and sinks: CSV landing, message topics and consumer read positions."""
