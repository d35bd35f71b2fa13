"""Jobs over a data folder: one function of (spark, data_dir) per query, with its check SQL."""
