"""DataFrame -> DataFrame operators of the click-prediction jobs."""
