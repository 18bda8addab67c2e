"""Price series and statistics for individual assets and asset pairs."""
