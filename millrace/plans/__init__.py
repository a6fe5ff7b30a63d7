"""End-to-end jobs and their business rules, composed from sources, operators and sinks."""
