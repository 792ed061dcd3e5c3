"""Jobs that build the analyst worklist from verdict logs and apply findings to the mapping."""
