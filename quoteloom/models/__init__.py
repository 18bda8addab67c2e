"""Models trained on the quote history: forecasting, segmentation and anomaly detection."""
