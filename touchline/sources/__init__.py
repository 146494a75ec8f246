"""Sources and sinks: raw tables, delivered CSV text and the layer catalog."""
