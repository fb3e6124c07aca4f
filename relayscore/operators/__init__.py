"""Record transforms, data-quality reports and the classifier."""
