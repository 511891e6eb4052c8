"""Load orchestration, ingestion audits and ad hoc queries."""
