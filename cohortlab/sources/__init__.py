"""Sources and sinks: source tables, stage tables, CSV, text reports, encoders."""
