"""End-to-end jobs that read from an input location and populate a warehouse."""
