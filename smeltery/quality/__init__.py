"""Data quality checks, audits, reconciliations, the sales quality gate and entity resolution."""
