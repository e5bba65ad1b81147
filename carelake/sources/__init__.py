"""Sources, sinks and table maintenance: raw deliveries, lake layers, extracts."""
