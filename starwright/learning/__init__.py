"""Models trained on sales data: segmentation, category imputation, shipping times, forecasting."""
