"""Machine learning jobs: churn prediction, segmentation and forecasting."""
