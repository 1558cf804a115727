"""K-means and agglomerative clustering of loans."""
