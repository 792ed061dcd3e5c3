"""Test helper for counting the rows a job reads from a table across all of its actions."""


def with_read_counter(df, accumulator):
    """Return ``df`` with its rows unchanged, incrementing ``accumulator`` for every row read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
