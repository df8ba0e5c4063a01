"""DataFrame -> DataFrame operators for profiling and cleaning tables of any size."""
