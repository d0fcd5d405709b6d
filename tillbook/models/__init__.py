"""MLlib models trained on cleaned line items."""
