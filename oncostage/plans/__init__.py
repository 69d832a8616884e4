"""End-to-end pipelines that chain operators to produce a result or publish a table."""
