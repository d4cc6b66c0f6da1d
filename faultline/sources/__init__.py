"""Sources and sinks: the stored catalog, service responses, request chunks
and the live event feed."""
