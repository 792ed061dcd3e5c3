"""Plant and meter matching, partitioned so that task size is bounded regardless of county size."""
