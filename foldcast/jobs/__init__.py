"""End-to-end jobs that read from an input path and write to an output directory."""
