"""The named jobs, one function (spark, data_dir, ...) -> DataFrame each, by domain."""
