"""DataFrame -> DataFrame operators: split, cleaning, windows, feeds, graph, grid, coverage, profiling."""
