"""Machine learning jobs: prediction, forecasting, segmentation and address linkage."""
