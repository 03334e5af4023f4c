"""DataFrame -> DataFrame operators over the staged property tables."""
