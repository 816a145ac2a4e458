"""Data quality audits for each layer, and reconciliation between layers."""
