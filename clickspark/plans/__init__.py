"""Named queries over the event data, each a function of DataFrames."""
