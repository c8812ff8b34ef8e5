"""The insurance preset and end-to-end jobs assembled from the operators."""
