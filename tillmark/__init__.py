"""Customer segmentation and lifetime value on Apache Spark."""
