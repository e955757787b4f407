"""Schema definitions and storage readers and writers."""
