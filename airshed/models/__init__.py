"""Models trained on the data lake: forecasting, imputation, clustering and fault detection."""
