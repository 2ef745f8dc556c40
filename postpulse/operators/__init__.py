"""DataFrame -> DataFrame operators.  They never collect, cache or change the session."""
