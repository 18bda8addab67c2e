"""Rankings and totals across assets."""
