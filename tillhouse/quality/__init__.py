"""Data quality: line validation rules, batch reconciliation and warehouse audits."""
