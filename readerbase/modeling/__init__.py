"""Reader clustering, persona labelling and propensity scoring.

Models are fitted in a sequence of Spark passes over the feature matrix: each task aggregates its
rows into per-cluster sums, and only those sums are collected to the driver. One pass updates any
number of models, so the 66 fits in model selection scan the data about as often as a single fit.
MLlib's estimators cannot share passes or warm-start from saved centroids, and its bisecting k-means
and Gaussian mixture do not handle the duplicate and constant features in this matrix.
"""
