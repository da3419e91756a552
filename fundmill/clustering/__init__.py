"""Risk tier clustering: k-means, silhouette scores and PCA over all funds."""
