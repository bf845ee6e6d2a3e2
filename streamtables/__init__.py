"""PySpark batch and streaming jobs for keyed record logs and the tables derived from them."""
