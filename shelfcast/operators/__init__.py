"""DataFrame -> DataFrame transforms, composable with ``DataFrame.transform``."""
