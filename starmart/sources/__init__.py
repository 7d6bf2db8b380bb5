"""Sources and sinks: delivered text lines, files and catalog tables."""
